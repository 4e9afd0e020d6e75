"""Scaling tests for merges into tables that are too large to shuffle on every batch."""

import pytest
from pyspark.sql import functions as F

from aftercare.operators.sieve import BloomFilter
from aftercare.sources import stored
from aftercare.sources.stored import MicroBatch, KeyedTable
from aftercare.streaming.queries import stream_claim_changes
from tests.compare import assert_rows, make_df, run_statement
from tests.effort import measured

CHANGE_FEED_SCHEMA = "id int, value string, _sequence long, _deleted boolean"


@pytest.mark.parametrize("max_words, most_candidates", [(1_000, 1_500), (1, 10_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, max_words, most_candidates
):
    df = spark.range(10_000).selectExpr("nullif(id, 0) AS id")
    bloom = BloomFilter(
        df.filter("coalesce(id, 0) % 10 = 0").selectExpr("int(id) AS id"), max_words
    )
    candidates, excluded = (
        [row.id for row in filter_fn(df).collect()]
        for filter_fn in (bloom.candidates, bloom.others)
    )
    assert {None, *range(10, 10_000, 10)} <= set(candidates) and len(
        candidates
    ) <= most_candidates
    assert len(candidates) + len(excluded) == len({*candidates, *excluded}) == 10_000


def test_micro_batch_merges_do_not_shuffle_existing_rows(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["id"], part_by="coalesce(id div 1000000, 0)"
    )
    original_conf = spark.conf.getAll
    table.create(
        spark.range(600_000).selectExpr("nullif(id, 0) AS id", "'old' AS value")
    )
    initial_changes = [
        (1, "new", 5, False),
        (2, None, 6, True),
        (None, "new", 7, False),
    ]
    late_changes = [(1, "stale", 4, False), (2, "stale", 3, False)]
    with measured(spark) as metrics:
        for batch_id, changes in enumerate(
            [initial_changes, [(-1, "added", 1, False)], late_changes]
        ):
            table.merge(
                make_df(spark, CHANGE_FEED_SCHEMA, changes),
                MicroBatch("east", batch_id),
            )
    assert 0 < metrics.shuffled_rows < 10_000
    assert_rows(
        table.read().filter("value != 'old' OR id = 2"),
        [(1, "new"), (None, "new"), (-1, "added")],
    )
    assert table.read().count() == 600_000
    assert spark.conf.getAll == original_conf


def test_small_files_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "TASK_ROWS", 99)
    monkeypatch.setattr(stored, "_MAX_FILES_PER_TASK", 0.5)
    table = KeyedTable(spark, str(tmp_path), ["id"], part_by="id div 1000")
    file_counts = []
    table.create(spark.range(100))
    for row_id in (100, 101):
        table.merge(spark.range(row_id, row_id + 1))
        file_counts.append(len(table.read().inputFiles()))
    assert file_counts == [2, 1]
    assert_rows(table.read().agg(F.count("*"), F.sum("id")), [(102, sum(range(102)))])


def test_copy_on_write_merge_matches_reference_sql(spark, messy_data, monkeypatch):
    monkeypatch.setattr(stored, "TASK_ROWS", 1)
    assert_rows(
        stream_claim_changes(spark, messy_data),
        run_statement(messy_data, "stream_claim_changes"),
    )
