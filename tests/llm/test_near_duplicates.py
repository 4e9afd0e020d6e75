"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from aftercare.llm.arrays import generate_seeds
from aftercare.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from aftercare.llm.weighted_minhash import weighted_samples
from tests.compare import assert_rows
from tests.llm.corpus import documents, edge_case_rows, random_text


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    docs = {(doc_id, text or "") for doc_id, text in rows}
    shingles = {}
    for _, text in docs:
        words = re.findall(r"[^ \t-\r]+", text.lower())
        counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        shingles[text] = {
            shingle: 1 + math.log(count) for shingle, count in counts.items()
        }
    doc_freqs = Counter(shingle for tfs in shingles.values() for shingle in tfs)
    idf = {
        shingle: 1 + math.log(len(shingles) / freq, len(shingles))
        for shingle, freq in doc_freqs.items()
    }
    total_weights = {
        text: sum(tf * idf[shingle] for shingle, tf in tfs.items())
        for text, tfs in shingles.items()
    }
    clusters = {text: {text} for text in shingles}
    for a, b in combinations(shingles, 2):
        overlap = sum(
            min(shingles[a][s], shingles[b][s]) * idf[s]
            for s in shingles[a].keys() & shingles[b].keys()
        )
        if overlap >= 0.8 * (total_weights[a] + total_weights[b] - overlap):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    expected = []
    for doc_id, text in docs:
        member_ids = [
            other_id for other_id, other_text in docs if other_text in clusters[text]
        ]
        min_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        expected.append((doc_id, min_id, len(member_ids), doc_id == min_id))
    return expected


def test_minhash_collision_rate_matches_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    features = generate_seeds(600) ^ np.uint64(12345)
    left, right = rng.uniform(0.2, 9, (2, 600))
    collision_rate = np.mean(
        weighted_samples(features[:500], left[:500], 8_000)
        == weighted_samples(features, right, 8_000)
    )
    left[500:] = 0
    assert collision_rate == pytest.approx(
        np.minimum(left, right).sum() / np.maximum(left, right).sum(), abs=0.02
    )


def test_clusters_match_brute_force(spark, without_broadcasts):
    texts = []
    for group_idx in range(12):
        variants = [random_text(150, 200 + group_idx)]
        for variant_idx in range(14):
            seed = 100 * group_idx + variant_idx
            variants.append(
                apply_random_edits(
                    random.Random(seed).choice(variants),
                    1 + (variant_idx + group_idx) % 5,
                    seed,
                )
            )
        texts += [*variants, variants[3], variants[5].upper()]
    random.Random(0).shuffle(texts)
    rows = edge_case_rows() + list(enumerate(texts, 1_000))
    docs = documents(spark, rows, "node", "digest", "class_id", "kept", "block")
    expected = brute_force_clusters(rows)
    assert len({size for _, _, size, _ in expected}) > 5
    assert_rows(
        cluster_near_duplicates(docs, NearDuplicateSettings(block_bytes=20_000)),
        expected,
    )


def test_clusters_large_duplicate_group_but_not_partial_overlaps(spark):
    original = random_text(200, 1)
    passage = random_text(80, 2)
    duplicates = [apply_random_edits(original, n % 2, n) for n in range(2_000)]
    partial_overlaps = [f"{random_text(60, 10 + n)} {passage}" for n in range(300)]
    clusters = cluster_near_duplicates(
        documents(spark, list(enumerate(duplicates + partial_overlaps)))
    )
    assert_rows(
        clusters,
        [(n, 0, 2_000, n == 0) for n in range(2_000)]
        + [(n, n, 1, True) for n in range(2_000, 2_300)],
    )


def test_clusters_near_duplicates_dissimilar_to_bucket_pivot(spark):
    original = random_text(200, 1)
    variants = [apply_random_edits(original, 6, seed) for seed in range(40)]
    rows = list(
        enumerate(
            [
                original,
                *(
                    apply_random_edits(text, 1, 100 + n)
                    for n, text in enumerate(variants * 2)
                ),
            ]
        )
    )
    expected = brute_force_clusters(rows)
    assert sum(size == 2 for _, _, size, _ in expected) > 60
    # With a few short LSH bands, most pairs collide only in buckets whose pivot is the original text.
    settings = NearDuplicateSettings(bands=5, band_samples=1)
    assert_rows(cluster_near_duplicates(documents(spark, rows), settings), expected)


def test_repeated_phrase_does_not_cause_false_match(spark):
    rows = [(n, random_text(50, n) + " buy now" * 1_000) for n in range(2)]
    assert_rows(
        cluster_near_duplicates(documents(spark, rows)),
        [(0, 0, 1, True), (1, 1, 1, True)],
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_deduplication_keeps_one_row_per_cluster(
    spark, without_broadcasts, broadcast_rows
):
    a, b, c = (random_text(200, seed) for seed in range(3))
    rows = [
        (4, a),
        (2, apply_random_edits(a, 1, 0)),
        (None, a),
        (7, b),
        (7, b),
        (4, c),
        (8, None),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows, "key", "kept", "row"), broadcast_rows=broadcast_rows
    )
    assert deduplicated_df.columns == ["doc_id", "text", "key", "kept", "row"]
    assert_rows(
        deduplicated_df, [(*rows[i], "clash", "clash", "clash") for i in (1, 3, 5, 6)]
    )


@pytest.mark.parametrize("rows", [[], [(3, "alone")]])
def test_empty_and_single_row_input(spark, rows):
    assert_rows(
        cluster_near_duplicates(documents(spark, rows)),
        [(doc_id, doc_id, 1, True) for doc_id, _ in rows],
    )
