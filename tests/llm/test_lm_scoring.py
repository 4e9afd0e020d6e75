"""Tests for language model token counts, normalisation and held-out likelihood."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aftercare.llm.lm_scoring import ModelSettings, score_documents
from aftercare.llm.log_bilinear import LogBilinearModel, Trainer, WordClasses
from tests.compare import assert_rows
from tests.llm.corpus import documents, edge_case_rows

CLASSES = WordClasses(1_000 / np.arange(1, 51))


def test_histories_do_not_cross_document_boundaries():
    histories = LogBilinearModel(CLASSES, 2, 4).histories(
        np.array([1, 2, 3, 4, 5, 6]), np.array([0, 3, 4, 6])
    )
    assert histories.tolist() == [
        [50, 50],
        [1, 50],
        [2, 1],
        [50, 50],
        [50, 50],
        [5, 50],
    ]


def test_probabilities_sum_to_one_with_random_parameters():
    model = LogBilinearModel(CLASSES, 2, 4)
    model = model.with_parameters(
        np.random.default_rng(1).normal(0, 2, len(model.parameters))
    )
    for history in ([50, 50], [0, 7], [49, 3]):
        assert np.exp(
            model.log_probabilities(np.tile(history, (50, 1)), np.arange(50))
        ).sum() == pytest.approx(1, 1e-5)


def test_training_converges_to_source_entropy():
    rng = np.random.default_rng(0)
    words = np.cumsum(rng.integers(1, 3, 600_000)) % 16
    model = LogBilinearModel(WordClasses(np.ones(16)), 2, 16)
    histories = model.histories(words, np.array([0, len(words)]))
    Trainer(model, noise_samples=8, rate=0.3).learn(
        histories[5_000:], words[5_000:], rng
    )
    bits_per_word = -model.log_probabilities(
        histories[:5_000], words[:5_000]
    ).mean() / math.log(2)
    assert 0.99 < bits_per_word < 1.15


def test_counts_and_unigram_scores_match_python_reference(spark):
    def is_training(doc_id):
        return doc_id is not None and doc_id % 3 != 0

    def tokenize(text):
        return [*re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()), None]

    counts = Counter(
        token
        for doc_id, text in edge_case_rows()
        if is_training(doc_id)
        for token in tokenize(text)
    )
    total, expected = counts.total(), []
    for doc_id, text in edge_case_rows():
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                is_training(doc_id),
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                score,
            )
        )

    docs = documents(spark, edge_case_rows(), "trained_on", "score", "token")
    untrained_settings = ModelSettings(vocabulary=100, rounds=0, block_bytes=4_000)
    scores = score_documents(docs, F.col("doc_id") % 3 != 0, untrained_settings)
    assert_rows(scores.drop("score"), expected)
    assert_rows(scores.drop("unigram_score"), expected, tolerance=1e-5)


def test_held_out_scores_exceed_unigram_and_shuffled_baselines(spark):
    def sample_markov_chain(seed):
        return [
            f"w{step % 40}"
            for step in np.cumsum(random.Random(seed).choices([1, 2, 7], k=400)) + seed
        ]

    rows = [(n, " ".join(sample_markov_chain(n))) for n in range(2_020)]
    rows += [
        (-n, " ".join(random.Random(n).sample(sample_markov_chain(n), 400)))
        for n in range(1, 20)
    ]
    scores = score_documents(
        documents(spark, rows),
        F.col("doc_id") >= 20,
        ModelSettings(block_bytes=400_000),
    )
    held_out = {row.doc_id: row for row in scores.filter("NOT trained_on").collect()}
    for n in range(1, 20):
        assert 0 > held_out[n].score > 0.7 * held_out[n].unigram_score
        assert (
            held_out[-n].score
            < held_out[-n].unigram_score
            == pytest.approx(held_out[n].unigram_score)
        )


@pytest.mark.parametrize("rows", [[], [(1, "a b")]])
def test_empty_training_set(spark, rows):
    assert_rows(
        score_documents(documents(spark, rows), F.lit(False)),
        [(1, False, 3, 0, 0, 0.0, 0.0)] * len(rows),
    )
