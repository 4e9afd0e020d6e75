"""Integration tests for the corpus jobs and pipeline on the sample tables."""

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from aftercare.llm import queries
from aftercare.sources.workspace import materialize
from tests.compare import assert_rows, make_df, query_duckdb
from tests.llm.corpus import documents, random_text, shingles


@pytest.fixture(scope="module")
def sample_docs(sample_data):
    return query_duckdb(
        sample_data, f"FROM '{sample_data}/documents.parquet' ORDER BY doc_id"
    )


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def find_overlaps(
    left_sets: dict[int, set], right_sets: dict[int, set]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(left ID, right ID, intersection size)`` for every pair of overlapping sets."""
    inverted_index = defaultdict(list)
    for right_id, elements in right_sets.items():
        for element in elements:
            inverted_index[element].append(right_id)
    for left_id, elements in left_sets.items():
        overlap_counts = Counter(
            right_id
            for element in elements
            for right_id in inverted_index.get(element, ())
        )
        yield from (
            (left_id, right_id, count) for right_id, count in overlap_counts.items()
        )


def test_near_duplicates_are_clustered_and_dissimilar_documents_are_singletons(
    spark, sample_data, sample_docs
):
    doc_shingles = {doc.doc_id: shingles(doc.text) for doc in sample_docs}
    pairs = [
        (a, b, overlap / (len(doc_shingles[a]) + len(doc_shingles[b]) - overlap))
        for a, b, overlap in find_overlaps(doc_shingles, doc_shingles)
        if a != b
    ]
    duplicate_pairs = [(a, b) for a, b, similarity in pairs if similarity >= 0.85]
    dissimilar_ids = {
        doc_id for doc_id, shingle_set in doc_shingles.items() if shingle_set
    } - {a for a, _, similarity in pairs if similarity >= 0.7}
    assert duplicate_pairs and dissimilar_ids

    rows = {
        row.doc_id: row for row in queries.near_copies(spark, sample_data).collect()
    }
    assert rows.keys() == doc_shingles.keys()
    assert [
        (a, b) for a, b in duplicate_pairs if rows[a].class_id != rows[b].class_id
    ] == []
    assert [doc_id for doc_id in dissimilar_ids if rows[doc_id].class_size > 1] == []
    assert {doc_id for doc_id, row in rows.items() if row.kept} == {
        row.class_id for row in rows.values()
    }


def test_benchmark_contamination_matches_brute_force_search(
    spark, sample_data, sample_docs
):
    items = query_duckdb(sample_data, f"FROM '{sample_data}/benchmark.parquet'")
    item_shingles = {item.item_id: shingles(item.text) for item in items}
    matches_by_doc = {doc.doc_id: {} for doc in sample_docs}
    for doc_id, item_id, overlap in find_overlaps(
        {doc.doc_id: shingles(doc.text) for doc in sample_docs}, item_shingles
    ):
        if (containment := overlap / len(item_shingles[item_id])) >= 0.8:
            matches_by_doc[doc_id][item_id] = containment
    assert any(matches_by_doc.values())

    expected = [
        (
            doc_id,
            bool(matches),
            len(matches),
            max(matches.values(), default=0.0),
            ",".join(map(str, sorted(matches))),
        )
        for doc_id, matches in matches_by_doc.items()
    ]
    assert_rows(queries.benchmark_contamination(spark, sample_data), expected)


def test_url_verdicts_match_reference_sql(spark, sample_data):
    view_sql = f"CREATE VIEW pages AS FROM '{sample_data}/pages.parquet';"
    assert_rows(
        queries.url_verdicts(spark, sample_data),
        query_duckdb(sample_data, view_sql + queries.URL_VERDICTS_SQL),
    )


def test_piece_digests_match_sentencepiece(
    spark, sample_data, sample_docs, tokenizer_folder
):
    tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_folder / queries.PIECE_MODEL)
    )
    encoded = [(doc.doc_id, tokenizer.encode(doc.text)) for doc in sample_docs]
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(tokenizer.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert_rows(queries.piece_digests(spark, sample_data), expected)


def test_stored_tokens_match_reference_tokenizer(
    spark, sample_data, sample_docs, tokenizer_folder
):
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / queries.WORD_TOKENIZER))
    expected = []
    offset = 0
    for doc in sample_docs:
        ids = [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 2]
        expected.append(
            (doc.doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        offset += len(ids)
    assert_rows(queries.stored_tokens(spark, sample_data), expected)


def test_secret_spans(spark, tmp_path):
    # This credential is fake.
    documents(spark, [(1, f"😀 token={'ab' * 12}"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected_spans = "assign:2:32,hex:8:32"
    expected = [
        (1, 1, 0, 1, sha256_hex(expected_spans), expected_spans, 0),
        (2, 0, 0, 0, sha256_hex(""), "", 0),
    ]
    assert_rows(queries.secret_spans(spark, str(tmp_path)), expected)


def test_assignment_span_includes_key_but_detection_uses_value(spark, tmp_path):
    # These credentials are fake.
    text = f"password=12345 'API_Key' : 'AKIA{'Q' * 16}' é secret=123456"
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = "assign:16:48,access:28:48,assign:52:65"
    assert_rows(
        queries.secret_spans(spark, str(tmp_path)),
        [(1, 2, 1, 0, sha256_hex(expected_spans), expected_spans, 0)],
    )


def test_language_identification_accuracy_on_held_out_documents(
    spark, sample_data, sample_docs
):
    held_out_labels = {
        doc.doc_id: doc.lang
        for doc in sample_docs
        if zlib.crc32(str(doc.doc_id).encode()) % 4 == 2
    }
    rows = queries.document_languages(spark, sample_data).filter("held_out").collect()
    assert {row.doc_id for row in rows} == held_out_labels.keys()
    assert (
        np.mean([row.lang_pred == held_out_labels[row.doc_id] for row in rows]) > 0.98
    )


def test_held_out_likelihood_exceeds_unigram_baseline(spark, sample_data):
    rows = queries.document_scores(spark, sample_data).filter("held_out").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 1 for row in rows)
    assert sum(row.score for row in rows) > 0.97 * sum(row.base_score for row in rows)


def test_quality_verdicts_match_labels(spark, sample_data):
    labels_df = queries.read_table(spark, sample_data, "labels")
    labelled_df = queries.quality_verdicts(spark, sample_data).join(labels_df, "doc_id")
    assert labelled_df.filter("base_failed AND kept").isEmpty()
    assert (
        np.mean(
            [
                row.kept == row.quality
                for row in labelled_df.filter("NOT base_failed").collect()
            ]
        )
        > 0.99
    )


def test_each_pipeline_stage_produces_expected_output(
    spark, tmp_path, tokenizer_folder
):
    benchmark_text = random_text(20, 0)
    clean_text = random_text(200, 1)
    long_text = random_text(30_000, 5)
    make_df(spark, "item_id long, text string", [(1, benchmark_text)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    # The password is fake.
    rows = [
        (1, clean_text),
        (1, clean_text),
        (2, f"{clean_text} more"),
        (3, None),
        (4, ""),
        (5, f"{random_text(99, 2)} {benchmark_text}"),
    ]
    rows += [(6, f"{random_text(99, 3)} password: hunter2!"), (None, long_text)]
    docs = documents(spark, rows, "row", "kept", "matches", "redacted")
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")

    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append(
            [row.doc_id for row in docs.orderBy("doc_id").collect()]
        )
    assert doc_ids_by_stage == [
        [None, 1, 1, 2, 5, 6],
        [None, 1, 5, 6],
        [None, 1, 6],
        [None, 1, 6],
    ]
    expected_docs = [
        (1, clean_text),
        (6, f"{random_text(99, 3)} password: [REDACTED]!"),
        (None, long_text),
    ]
    assert_rows(
        docs,
        [(doc_id, text, *["clash"] * 4, len(text)) for doc_id, text in expected_docs],
    )
    tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_folder / queries.PIECE_MODEL)
    )
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert_rows(
        encoded_df.select("doc_id", "ids"),
        [(doc_id, tokenizer.encode(text)) for doc_id, text in expected_docs],
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, "item_id long, text string", []).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
