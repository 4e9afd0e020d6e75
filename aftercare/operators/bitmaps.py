"""Sets of days or months, stored as sparse bitmaps.

A bitmap is an array of words ``(start, bits)``, where bit ``i`` represents position
``start + i``. It is built with a hash aggregation that deduplicates before the shuffle. Its
size depends on the date range rather than the row count: three years of days take 18 words, even
for a skewed member id with a third of all claims. Days in a window can then be counted without
a range join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_bitmaps(
    df: DataFrame,
    key_cols: Sequence[str],
    position: Column,
    conditions: Mapping[str, Column],
    lane: Column | None = None,
) -> DataFrame:
    """Return one row per key, with a bitmap ``<name>`` and its cardinality ``<name>_count`` for each condition.

    Args:
        df: The DataFrame to aggregate.
        key_cols: Grouping columns.
        position: Integer position of a row. Null counts as a distinct position outside every range.
        conditions: Maps each bitmap column name to the condition for including a row's position.
        lane: Optional subgroup. Rows with the same position in different subgroups are counted separately.
    """
    flagged_df = df.select(
        *key_cols,
        position.alias("position"),
        (F.lit(0) if lane is None else lane).alias("lane"),
        *[condition.alias(name) for name, condition in conditions.items()],
    )
    words_df = flagged_df.groupBy(
        *key_cols, "lane", F.expr("position & -64 AS start")
    ).agg(
        *[
            F.expr(
                f"bit_or(IF({name}, shiftleft(1L, coalesce(position & 63, 0)), 0L)) AS {name}"
            )
            for name in conditions
        ]
    )
    return words_df.groupBy(*key_cols).agg(
        *[
            F.expr(
                f"collect_list(IF({name} != 0, struct(start, {name} AS bits), NULL)) AS {name}"
            )
            for name in conditions
        ],
        *[F.expr(f"sum(bit_count({name})) AS {name}_count") for name in conditions],
    )


def count_between(bitmap_col: str, start_col: str, end_col: str) -> Column:
    """Count the set positions between ``start_col`` and ``end_col``, inclusive."""
    start_mask = f"shiftleft(-1L, greatest({start_col} - word.start, 0))"
    end_mask = f"shiftrightunsigned(-1L, greatest(word.start + 63 - {end_col}, 0))"
    bit_count_expr = f"IF(word.start BETWEEN {start_col} - 63 AND {end_col}, bit_count(word.bits & {start_mask} & {end_mask}), 0)"
    return F.expr(
        f"coalesce(aggregate({bitmap_col}, 0L, (total, word) -> total + {bit_count_expr}), 0L)"
    )


def bitmap_positions(bitmap_col: str) -> Column:
    """Return a bitmap's non-null positions as a sorted array, or an empty array for a null bitmap."""
    word_positions = "filter(sequence(word.start, word.start + 63), position -> getbit(word.bits, position & 63) = 1)"
    non_null_words = f"filter({bitmap_col}, word -> word.start IS NOT NULL)"
    return F.expr(
        f"coalesce(sort_array(flatten(transform({non_null_words}, word -> {word_positions}))), array())"
    )
