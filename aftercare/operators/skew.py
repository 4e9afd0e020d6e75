"""Data skew detection and key salting.

Keys are hashed into a fixed number of buckets, and the rows per bucket are counted. The histogram
is exact, deterministic and small for any input: its size scales with the number of shuffle
partitions. A skewed bucket is then divided into splits a quarter the size of an average partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SPLIT_ROWS = 10_000
TASK_ROWS = 500_000
_SPLITS_PER_PARTITION = 4
_BUCKETS_PER_PARTITION = 32


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def task_count(df: DataFrame, row_count: int) -> int:
    """Return the shuffle partition count, raised if needed to limit each task to about :data:`TASK_ROWS` rows."""
    return max(shuffle_partitions(df), -(-row_count // TASK_ROWS))


def key_bucket(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the hash bucket of a row's key."""
    return F.pmod(
        F.xxhash64(*keys), F.lit(shuffle_partitions(df) * _BUCKETS_PER_PARTITION)
    )


def find_skewed_buckets(
    df: DataFrame,
    bucket: Column,
    min_piece_rows: int = MIN_SPLIT_ROWS,
    weight: str = "1",
) -> DataFrame:
    """Return a single row with ``pieces``: a map from each skewed bucket to its number of splits.

    The map has fewer than four entries per shuffle partition, so it is safe to send to every task.
    Each row is weighted by the SQL expression ``weight``.
    """
    rows_per_split = f"greatest(total / {shuffle_partitions(df) * _SPLITS_PER_PARTITION}, {min_piece_rows})"
    skewed_loads = f"map_filter(loads, (bucket, load) -> load > {rows_per_split})"
    return (
        df.groupBy(bucket.alias("bucket"))
        .agg(F.expr(f"sum({weight}) AS count"))
        .selectExpr(
            "map_from_entries(collect_list(struct(bucket, count))) AS loads",
            "sum(count) AS total",
        )
        .selectExpr(
            f"transform_values({skewed_loads}, (bucket, load) -> ceil(load / {rows_per_split})) AS pieces"
        )
    )


def split_count(skewed_buckets: DataFrame, bucket: Column) -> Column:
    """Return the number of splits that :func:`find_skewed_buckets` gives a row's bucket, or 1 if not skewed."""
    return F.coalesce(F.try_element_at(skewed_buckets.scalar(), bucket), F.lit(1))


def _apply_salt(
    df: DataFrame, lookup: DataFrame, num_splits: Column, salt_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    salted = df.withColumn(
        "_salt", F.coalesce(F.pmod(F.xxhash64(*salt_cols), num_splits), F.lit(0))
    )
    replicated = lookup.withColumn("_pieces", num_splits).withColumn(
        "_salt", F.expr("explode(sequence(0L, _pieces - 1))")
    )
    return salted, replicated.drop("_pieces")


def add_salt(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    min_piece_rows: int = MIN_SPLIT_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of :func:`salted_join`, each with the additional join key ``_salt``."""
    bucket = key_bucket(df, keys)
    return _apply_salt(
        df,
        lookup,
        split_count(find_skewed_buckets(df, bucket, min_piece_rows), bucket),
        salt_cols,
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_cols: Sequence[str],
    min_piece_rows: int = MIN_SPLIT_ROWS,
) -> DataFrame:
    """Join like ``df.join(lookup, keys, how)``, salting hot keys to spread their rows across tasks.

    Adaptive query execution cannot split a skewed join whose other side was just aggregated on the
    join key, which is how most lookups are built. Here the rows in skewed buckets are salted, and
    only the lookup rows in those buckets are replicated. This grows a lookup with evenly distributed
    keys by at most an eighth, and costs one extra scan of the key columns of ``df``.
    The join strategy is left to Spark, so a small lookup is still broadcast.

    Args:
        df: The large side. It is scanned twice, so it should be a plain or filtered table.
        lookup: The smaller side, with few rows per key.
        keys: Join keys. Nulls never match, and are salted like any other key.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        salt_cols: Columns of ``df`` that vary within a key, hashed to compute the salt.
        min_piece_rows: Buckets up to this size are never split.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted join cannot be of type {how!r}")
    salted, replicated = add_salt(df, lookup, keys, salt_cols, min_piece_rows)
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join in which a key may have many rows on both sides.

    Such a key has a small input size, so Spark would produce all its output in one task. Here keys are
    salted by output row count, and the partition count is set explicitly. Both sides are scanned twice.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False)).dropna()
    )
    pair_counts = tagged_keys.groupBy(*keys).agg(
        F.expr("count_if(_left) * greatest(count_if(NOT _left), 1) AS _pairs")
    )
    bucket = key_bucket(left, keys)
    num_splits = split_count(
        find_skewed_buckets(pair_counts, bucket, weight="_pairs"), bucket
    )
    salted, replicated = _apply_salt(left, right, num_splits, salt_cols)
    repartitioned = salted.repartition(shuffle_partitions(left), *keys, "_salt")
    return repartitioned.join(replicated, [*keys, "_salt"], how).drop("_salt")
