"""Skew-tolerant row numbering within groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aftercare.operators.skew import MIN_SPLIT_ROWS, key_bucket, find_skewed_buckets
from aftercare.sources.workspace import materialize


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    min_piece_rows: int = MIN_SPLIT_ROWS,
) -> DataFrame:
    """Add a 1-based ``position`` and the group's ``first``, ``previous`` and ``next`` row.

    The three rows are structs of the ``order`` and ``carry`` columns. ``order`` is ascending with
    nulls first, and must be unique within a group. Null keys are grouped together.

    Non-skewed groups use a single window. Groups too large for one task are detected by an eager
    count when this function is called, then range-partitioned, numbered per range and recombined.
    """
    with_struct = rows.withColumn("_row", F.struct(*order, *carry))
    bucket = key_bucket(rows, keys)
    split_counts = find_skewed_buckets(rows, bucket, min_piece_rows).first().pieces
    if not split_counts:
        return _number_rows(with_struct, keys, order).drop("_row")
    is_skewed = bucket.isin(list(split_counts))
    numbered_skewed = _number_rows_by_range(
        with_struct.filter(is_skewed), keys, order, sum(split_counts.values())
    )
    return (
        _number_rows(with_struct.filter(~is_skewed), keys, order)
        .unionByName(numbered_skewed)
        .drop("_row")
    )


def _number_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {
            "position": F.row_number().over(window).cast("long"),
            "first": F.first("_row").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "previous": F.lag("_row").over(window),
            "next": F.lead("_row").over(window),
        }
    )


def _number_rows_by_range(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], num_ranges: int
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both consumers the same ranges.
    partitioned = materialize(
        rows.repartitionByRange(num_ranges, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    # Wrap the keys in a struct to make the join null-safe.
    partitioned = partitioned.select(
        F.struct(*keys).alias("_group"),
        *[name for name in partitioned.columns if name not in keys],
    )
    range_key = ["_group", "_range"]
    range_window = Window.partitionBy("_group").orderBy("_range")
    boundaries = materialize(
        partitioned.groupBy(*range_key)
        .agg(
            F.count("*").alias("_rows"),
            F.min("_row").alias("_head"),
            F.max("_row").alias("_tail"),
        )
        .select(
            *range_key,
            (F.sum("_rows").over(range_window) - F.col("_rows")).alias("_offset"),
            F.first("_head").over(range_window).alias("_first"),
            F.lag("_tail").over(range_window).alias("_previous"),
            F.lead("_head").over(range_window).alias("_next"),
        )
    )
    # Set the partition count explicitly: duplicates compress so well that Spark would coalesce their partitions.
    numbered = _number_rows(
        partitioned.repartition(2 * num_ranges, *range_key), range_key, order
    ).join(boundaries, range_key)
    return numbered.select("*", "_group.*").select(
        *rows.columns,
        (F.col("position") + F.col("_offset")).alias("position"),
        F.col("_first").alias("first"),
        F.coalesce("previous", "_previous").alias("previous"),
        F.coalesce("next", "_next").alias("next"),
    )
