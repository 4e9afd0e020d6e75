"""Tests for joining corpus-level aggregates back to the words in stored blocks."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from aftercare.llm import arrays
from aftercare.llm.blocks import WordBlocks
from aftercare.llm.tasks import sanitize_text
from aftercare.llm.text import split_words
from tests.compare import assert_rows
from tests.llm.corpus import documents, edge_case_rows


@pytest.fixture(scope="module")
def blocks(spark):
    return WordBlocks.store(
        documents(spark, edge_case_rows()).select("doc_id", sanitize_text()),
        split_words,
        block_bytes=2_000,
    )


def corpus_counts(blocks):
    def count_block(block):
        return {
            "word": block.vocabulary,
            "uses": np.bincount(block.codes, minlength=len(block.vocabulary)),
        }

    def count_shard(shard):
        codes, _ = arrays.factorize(shard["word"])
        return pa.array(np.bincount(codes, shard["uses"].to_numpy())[codes])

    def build_doc_counts(block, _, counts):
        yield {
            "doc_id": block.rows.field("doc_id"),
            "counts": arrays.to_lists(counts.take(block.codes), block.offsets),
        }

    keys = blocks.keys(
        count_block, pa.schema({"word": pa.string(), "uses": pa.int64()})
    )
    return keys.join_back(
        count_shard, pa.int64(), build_doc_counts, "doc_id long, counts array<long>"
    )


def test_join_back_returns_corpus_count_for_each_word_position(blocks):
    tokenized_docs = [
        (doc_id, re.findall(r"[^ \t-\r]+", text or ""))
        for doc_id, text in edge_case_rows()
    ]
    counts = Counter(word for _, words in tokenized_docs for word in words)
    assert blocks.table.count() > 10
    assert_rows(
        corpus_counts(blocks),
        [
            (doc_id, [counts[word] for word in words])
            for doc_id, words in tokenized_docs
        ],
    )


def test_shuffles_only_keys_and_results(blocks):
    plan = corpus_counts(blocks)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2 and "Bucketed: true" in plan


def test_invalid_utf8_is_replaced(spark):
    # The 0xFF byte is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert invalid_df.select(sanitize_text()).first().text == "a�b"


def test_string_hash_is_independent_of_other_array_elements():
    strings = ["", "\x00", "a", "ab", "ba", "a\x00", "y" * 100_000]
    batch_hashes = arrays.hash_strings(pa.array(strings)).tolist()
    assert batch_hashes == [
        arrays.hash_strings(pa.array([value]))[0] for value in strings
    ]
    assert len(set(batch_hashes)) == len(strings)
