"""Top-N rows per group and global ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK_BANDS = 4096


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit to each input partition before the shuffle, so a skewed group
    shuffles at most ``n`` rows per partition.

    All other columns act as tie-breakers, which keeps the result deterministic across task
    retries. It also gives every downstream consumer the same shuffle, which Spark then reuses.
    The trade-off is that column pruning is lost, so pass only the columns that are needed.
    """
    tie_breakers = [name for name in rows.columns if name not in keys]
    window = Window.partitionBy(*keys).orderBy(*order, *tie_breakers)
    return rows.withColumn(rank_col, F.row_number().over(window)).filter(
        f"{rank_col} <= {n}"
    )


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group; see :func:`top_n_per_group`."""
    return top_n_per_group(rows, keys, order, 1, "_place").drop("_place")


def rank_shares(rows: DataFrame, share_col: str, rank_col: str) -> DataFrame:
    """Rank each distinct value of ``share_col`` (0 to 1) as one plus the number of rows with a lower value.

    Values are ranked within fixed-width bands and offset by the row counts of the lower bands, so
    only the band totals, never the rows, are moved to a single partition.
    """
    value_counts = (
        rows.groupBy(share_col)
        .count()
        .withColumn("band", F.floor(F.col(share_col) * _RANK_BANDS))
    )
    preceding = (Window.unboundedPreceding, -1)
    offsets = (
        value_counts.groupBy("band")
        .agg(F.sum("count").alias("count"))
        .select(
            "band",
            F.sum("count")
            .over(Window.orderBy("band").rowsBetween(*preceding))
            .alias("in_lower_bands"),
        )
    )
    offset_in_band = F.sum("count").over(
        Window.partitionBy("band").orderBy(share_col).rowsBetween(*preceding)
    )
    rank = (
        F.coalesce("in_lower_bands", F.lit(0))
        + F.coalesce(offset_in_band, F.lit(0))
        + 1
    )
    return value_counts.join(offsets, "band").select(
        share_col, rank.cast("int").alias(rank_col)
    )
