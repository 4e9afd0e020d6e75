"""Tests for the benchmark containment search, checked against a brute-force reference."""

import random

from aftercare.llm.decontamination import ContainmentSettings, find_benchmark_items
from tests.compare import assert_rows, make_df
from tests.llm.corpus import documents, edge_case_rows, random_text, shingles

ITEM_SCHEMA = "item_id long, text string"


def find_benchmark_matches(spark, rows, items, settings=ContainmentSettings()):
    docs = documents(spark, rows, "matches", "row", "found")
    annotated_df = find_benchmark_items(
        docs, make_df(spark, ITEM_SCHEMA, items), settings
    )
    assert annotated_df.columns == ["doc_id", "text", "row", "found", "matches"]
    return annotated_df.selectExpr("doc_id", "inline(matches)")


def test_results_match_brute_force_search(spark):
    rng = random.Random(0)
    items = [
        (n, random_text(rng.choice([5, 6, 9, 14, 30, 60, 400]), 1_000 + n))
        for n in range(80)
    ]
    rows = edge_case_rows()
    for n in range(240):
        words = items[n % 80][1].split()
        if n % 3 == 1:
            words[rng.randrange(len(words))] = "changed"
        if n % 3 == 2:
            words.insert(len(words) // 2, random_text(300, n))
        rows.append(
            (
                100 + n,
                " ".join(
                    [
                        random_text(rng.choice([0, 7, 5_000]), 2_000 + n),
                        *words,
                        random_text(n, 3_000 + n),
                    ]
                ),
            )
        )
    items += [items[0], (None, items[1][1]), (90, None), (91, ""), (92, "two words")]

    item_shingles = [
        (item_id, shingles(text)) for item_id, text in set(items) if shingles(text)
    ]
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    containment_scores = [
        (doc_id, item_id, len(item_set & doc_set) / len(item_set))
        for doc_id, doc_set in doc_shingles
        for item_id, item_set in item_shingles
    ]
    expected = [row for row in containment_scores if row[2] >= 0.8]
    assert 100 < len(expected) < 230
    assert_rows(find_benchmark_matches(spark, rows, items), expected)
    assert_rows(
        find_benchmark_matches(
            spark, rows, items, ContainmentSettings(index_bytes=15_000)
        ),
        expected,
    )


def test_matching_ignores_case_and_punctuation(spark):
    rows = [
        (1, "So: “WHAT is the-capital\nof Élan?” she asked."),
        (2, "what is the capital of France"),
    ]
    assert_rows(
        find_benchmark_matches(spark, rows, [(7, "What is the capital of élan?")]),
        [(1, 7, 1.0)],
    )


def test_containment_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(14)]
    rows = [(1, " ".join(words[:12])), (2, " ".join(words[:11]))]
    assert_rows(
        find_benchmark_matches(spark, rows, [(7, " ".join(words))]), [(1, 7, 0.8)]
    )


def test_empty_inputs_produce_no_matches(spark):
    assert_rows(find_benchmark_matches(spark, [], [(1, random_text(9, 1))]), [])
    assert_rows(
        find_benchmark_matches(spark, [(1, None)], [(1, random_text(9, 1))]), []
    )
    assert_rows(
        find_benchmark_items(
            documents(spark, [(1, "a b")]), make_df(spark, ITEM_SCHEMA, [])
        ),
        [(1, "a b", [])],
    )
