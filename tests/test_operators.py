"""Test generic operators against brute-force results, with thresholds low enough to trigger skew handling."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aftercare import count_differences, list_differences
from aftercare.operators.bitmaps import build_bitmaps, count_between, bitmap_positions
from aftercare.operators.components import connected_components
from aftercare.operators.joins import join_upcoming
from aftercare.operators.ranking import rank_shares
from aftercare.operators.sequence import number_rows
from aftercare.operators.skew import salted_join
from aftercare.operators.walks import follow_links
from tests.brute_force import find_connected_components, find_path_ends
from tests.compare import assert_rows, make_df


@pytest.fixture
def rng():
    return random.Random(11)


def skewed_keys(rng, count):
    return rng.choices(["hot", None, *"abcdefghij"], [20, 10, *[1] * 10], k=count)


def test_bitmaps_count_distinct_positions_across_word_boundaries(spark, rng):
    days = [rng.randint(-140, 140) for _ in range(150)] + [
        -65,
        -64,
        -1,
        0,
        63,
        64,
        None,
        None,
    ]
    unique = sorted({day for day in days if day is not None})
    ranges = [
        (start, start + length)
        for start in range(-150, 150, 7)
        for length in (-1, 0, 30, 63, 64, 200)
    ]
    days_df = make_df(spark, "key int, day int", [(1, day) for day in days])
    bitmaps = build_bitmaps(days_df, ["key"], F.col("day"), {"days": F.lit(True)})
    ranges_df = make_df(
        spark,
        "key int, low int, high int",
        [(1, *bounds) for bounds in ranges] + [(2, 0, 9)],
    )
    actual = ranges_df.join(bitmaps, "key", "left").select(
        "low",
        "high",
        count_between("days", "low", "high"),
        "days_count",
        bitmap_positions("days"),
    )
    expected = [
        (low, high, sum(low <= day <= high for day in unique), len(unique) + 1, unique)
        for low, high in ranges
    ]
    assert_rows(actual, [*expected, (0, 9, 0, None, [])])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, without_broadcasts, rng, how):
    skewed_df = make_df(spark, "id int, key string", enumerate(skewed_keys(rng, 600)))
    lookup = make_df(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 2), ("a", None), (None, 4), ("absent", 5)],
    )
    salted = salted_join(skewed_df, lookup, ["key"], how, ["id"], min_piece_rows=1)
    assert_rows(salted, skewed_df.join(lookup, "key", how).collect())


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full", ["id"])


@pytest.mark.parametrize(
    "min_piece_rows", [40, 10_000], ids=["in ranges", "in one window"]
)
def test_number_rows_adds_position_and_first_previous_and_next_rows(
    spark, rng, min_piece_rows
):
    rows = [
        (key, rng.choice([None, 1, 2]), row_id)
        for row_id, key in enumerate(skewed_keys(rng, 500))
    ]
    groups = defaultdict(list)
    for key, _, row_id in sorted(rows, key=lambda row: (row[1] or 0, row[2])):
        groups[key].append(row_id)
    expected = [
        (row_id, index + 1, group[0], [None, *group][index], [*group, None][index + 1])
        for group in groups.values()
        for index, row_id in enumerate(group)
    ]
    input_df = make_df(spark, "key string, tick int, id int", rows)
    numbered = number_rows(
        input_df, ["key"], ["tick", "id"], min_piece_rows=min_piece_rows
    )
    assert_rows(
        numbered.select("id", "position", "first.id", "previous.id", "next.id"),
        expected,
    )


def test_join_upcoming_returns_first_two_events_on_or_after_day(spark, rng):
    events = [(rng.choice("ab"), rng.randrange(30), event_id) for event_id in range(40)]
    left_rows = [(key, day) for key in "abc" for day in range(-1, 32)] * 2
    expected = []
    for key, day in left_rows:
        upcoming_ids = [
            event_id for k, d, event_id in sorted(events) if k == key and d >= day
        ]
        expected.append((key, day, *[*upcoming_ids, None, None][:2]))
    events_df = make_df(
        spark, "key string, day int, id int", [*events, ("a", None, -1)]
    )
    joined = join_upcoming(
        make_df(spark, "key string, asked int", left_rows),
        events_df,
        "key",
        "asked",
        "day",
    )
    assert_rows(
        joined.select("key", "asked", "upcoming.id", "after_upcoming.id"), expected
    )


def test_tied_shares_get_same_rank(spark, rng):
    shares = [
        rng.choice([0.0, 1.0, 0.25, rng.random(), 0.5 + rng.random() / 1e5])
        for _ in range(200)
    ]
    ranks = rank_shares(make_df(spark, "share double", zip(shares)), "share", "rank")
    assert_rows(
        ranks,
        [(share, 1 + sum(other < share for other in shares)) for share in set(shares)],
    )


def test_follow_links_stops_at_last_unvisited_node(spark, rng):
    links = {node: rng.randrange(330) for node in range(300)}
    links |= {node: node + 1 for node in range(1000, 1150)}
    links |= {node: node + 1 for node in range(2000, 2100)} | {2100: 2040}
    links |= {node: node + 1 for node in range(3000, 3015)} | {
        3015: 3000,
        4000: 4000,
        3999: 4000,
    }
    assert_rows(
        follow_links(make_df(spark, "node long, successor long", links.items())),
        find_path_ends(links),
    )


def test_follow_links_traverses_long_path_into_short_cycle(spark):
    links = {node: node + 1 for node in range(20)} | {20: 19}
    assert_rows(
        follow_links(make_df(spark, "node long, successor long", links.items())),
        find_path_ends(links),
    )


@pytest.mark.parametrize(
    "block_edges", [25, 100_000], ids=["over many blocks", "in one block"]
)
def test_connected_components_match_brute_force(spark, rng, block_edges):
    path = [("path", node, node + 1) for node in range(300)]
    star = [("star", -1, -leaf) for leaf in range(2, 120)]
    random_edges = [
        (None, rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(160)
    ]
    edges = [*path, *star, *star, *random_edges, ("loop", 5000, 5000)]
    components = defaultdict(set)
    for row in connected_components(
        make_df(spark, "key string, a long, b long", edges), "key", block_edges
    ).collect():
        components[row.component].add(row.node)
    assert set(map(frozenset, components.values())) == find_connected_components(
        (a, b) for _, a, b in edges if a != b
    )


def test_reconciliation_handles_nulls_and_unmatched_keys(spark):
    schema = "id int, x_flag string, x_count int, ignored int"
    null_key = (None, "Y", 0, 0)
    expected = make_df(
        spark,
        schema,
        [(1, "Y", 1, 0), (2, None, 2, 0), (3, "N", None, 0), (4, None, 4, 0), null_key],
    )
    actual = make_df(
        spark,
        schema,
        [(1, "Y", 1, 9), (2, "N", 2, 0), (3, "n", None, 0), (5, "Y", 5, 0), null_key],
    )
    assert_rows(
        list_differences(expected, actual, ["id"], "x_"),
        [
            (2, "x_flag", None, "N", "changed"),
            (3, "x_flag", "N", "n", "changed"),
            (4, "x_flag", None, None, "missing"),
            (4, "x_count", "4", None, "missing"),
            (5, "x_flag", None, "Y", "extra"),
            (5, "x_count", None, "5", "extra"),
        ],
    )
    diff_counts = count_differences(expected, actual, ["id"], "x_")
    assert_rows(
        diff_counts,
        [("x_flag", 5, 5, 1, 1, 2, False), ("x_count", 5, 5, 1, 1, 0, False)],
    )
    assert_rows(
        count_differences(expected, expected, ["id"], "x_f"),
        [("x_flag", 5, 5, 0, 0, 0, True)],
    )
    with pytest.raises(ValueError, match="x_count"):
        count_differences(expected, actual.drop("x_count"), ["id"], "x_")


@pytest.mark.parametrize(("expected_copies", "actual_copies"), [(1, 2), (2, 1), (2, 2)])
def test_duplicate_keys_are_counted_per_side_and_fail_reconciliation(
    spark, expected_copies, actual_copies
):
    rows = [(1, "Y"), (2, "N"), (3, None)]
    dfs = [
        make_df(spark, "id int, x_flag string", rows * copies)
        for copies in (expected_copies, actual_copies)
    ]
    expected_summary = (
        "x_flag",
        3 * expected_copies,
        3 * actual_copies,
        0,
        0,
        0,
        False,
    )
    assert_rows(count_differences(*dfs, ["id"], "x_"), [expected_summary])
    assert_rows(
        list_differences(*dfs, ["id"], "x_"),
        [(key, "x_flag", flag, flag, "repeated") for key, flag in rows],
    )
