"""Test stored table idempotency, atomicity and compaction, and the shared checkpoint directory."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from aftercare.sources import files
from aftercare.sources.stored import (
    AppendTable,
    MicroBatch,
    KeyedTable,
    PartitionedTable,
)
from aftercare.sources.tables import write_table
from aftercare.sources.workspace import get_checkpoint_dir
from tests.compare import assert_rows, make_df

ROW_SCHEMA = "id int, value string"
CHANGE_FEED_SCHEMA = f"{ROW_SCHEMA}, _sequence long, _deleted boolean"


def test_merge_ignores_stale_changes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.create(
        make_df(spark, ROW_SCHEMA, [(1, "old"), (2, "old"), (3, "old"), (None, "old")])
    )
    initial_changes = [
        (1, "new", 5, False),
        (2, None, 6, True),
        (None, "new", 7, False),
        (9, None, 8, True),
    ]
    table.merge(make_df(spark, CHANGE_FEED_SCHEMA, initial_changes))
    late_changes = [
        (1, "stale", 4, False),
        (2, "stale", 3, False),
        (9, "stale", 2, False),
        (4, "added", 1, False),
    ]
    table.merge(make_df(spark, CHANGE_FEED_SCHEMA, late_changes * 2))
    assert_rows(table.read(), [(1, "new"), (3, "old"), (4, "added"), (None, "new")])


def test_merge_rewrites_only_affected_partitions_and_read_is_plain_scan(
    spark, tmp_path, without_broadcasts, capsys
):
    table = KeyedTable(spark, str(tmp_path), ["id"], part_by="id div 10")
    table.create(
        make_df(spark, ROW_SCHEMA, [(row_id, "old") for row_id in (1, 2, 11, 21)])
    )
    old_paths = table.latest().folders
    for seq in (1, 2):
        table.merge(
            make_df(
                spark,
                CHANGE_FEED_SCHEMA,
                [(1, f"new {seq}", seq, False), (21, None, seq, True)],
            )
        )
    assert [
        partition
        for partition, path in table.latest().folders.items()
        if path == old_paths[partition]
    ] == ["1"]
    assert len(table.unused_folders()) == 1
    assert_rows(table.read(), [(1, "new 2"), (2, "old"), (11, "old")])
    table.read().explain()
    assert not re.search("Exchange|Sort|Join", capsys.readouterr().out)


def test_skewed_partition_is_rewritten_by_multiple_tasks(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = KeyedTable(spark, str(tmp_path), ["id"], part_by="least(id, 1)")
    table.create(spark.range(100_000))
    table.merge(spark.range(99_999, 100_001))
    rows_per_file = [
        row["count"]
        for row in table.read().groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 100_001 and max(rows_per_file) < 50_000


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.create(spark.range(2).withColumn("value", F.lit("old")))
    failing_df = spark.range(4).withColumn(
        "value", F.expr("IF(id < 3, 'new', raise_error('lost'))")
    )
    with pytest.raises(Exception, match="lost"):
        table.merge(failing_df)
    assert_rows(table.read(), [(0, "old"), (1, "old")])


def test_reads_have_snapshot_isolation(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.merge(make_df(spark, ROW_SCHEMA, [(1, "old")]))
    snapshot_df = table.read()
    table.merge(make_df(spark, ROW_SCHEMA, [(1, "new")]))
    table.create(make_df(spark, ROW_SCHEMA, [(2, "ignored")]))
    assert_rows(snapshot_df, [(1, "old")])
    assert_rows(table.read(), [(1, "new")])


def test_append_is_idempotent_per_stream_and_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append(make_df(spark, ROW_SCHEMA, [(1, "first")]), MicroBatch("east", 0))
    committed_df = table.append(
        make_df(spark, ROW_SCHEMA, [(1, "again")]), MicroBatch("east", 0)
    )
    table.append(make_df(spark, ROW_SCHEMA, [(2, "other")]), MicroBatch("west", 0))
    assert_rows(committed_df, [(1, "first")])
    assert_rows(table.read(), [(1, "first"), (2, "other")])


def test_older_batches_are_compacted(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), max_batches=2)
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        table.append(
            make_df(spark, ROW_SCHEMA, [(batch_id, "row")]),
            MicroBatch("east", batch_id),
        )
    assert_rows(table.read(), [(batch_id, "row") for batch_id in range(5)])
    assert (table.latest().number, len(table.latest().folders)) == (5, 3)


def test_partitions_are_replaced_or_emptied_only_on_commit(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "id")
    table.commit(
        table.write(make_df(spark, ROW_SCHEMA, [(1, "old"), (2, "old"), (3, "old")]))
    )
    staged = table.write(make_df(spark, ROW_SCHEMA, [(2, "new")]), values=[2, 3])
    assert_rows(table.read(), [(1, "old"), (2, "old"), (3, "old")])
    table.commit(staged)
    assert_rows(table.read(), [(1, "old"), (2, "new")])


def test_writes_do_not_overwrite_existing_paths(spark, tmp_path):
    files.create_text(spark, f"{tmp_path}/note.txt", "fürst")
    with pytest.raises(FileExistsError):
        files.create_text(spark, f"{tmp_path}/note.txt", "second")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(1), str(tmp_path))
    assert files.read_text(spark, f"{tmp_path}/note.txt") == "fürst"


def test_cluster_requires_explicit_checkpoint_dir():
    def make_cluster_session(**conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session())
