"""Join helpers that Spark does not provide as a single call."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but treat null keys as equal."""
    key_aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    joined = left.join(
        right.withColumnsRenamed(key_aliases),
        [F.equal_null(*pair) for pair in key_aliases.items()],
        how,
    )
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in key_aliases.items()}
        )
    return joined.drop(*key_aliases.values())


def join_upcoming(
    df: DataFrame, events: DataFrame, key: str, date_col: str, event_date_col: str
) -> DataFrame:
    """Forward as-of join: add the key's first two events on or after each row's date.

    ``upcoming`` and ``after_upcoming`` are structs of the event date and the remaining event columns,
    which break ties between same-day events. They are null if no such event exists. Rows with a
    null key or date are dropped, and events with a null key or date never match.

    Only the distinct dates of ``df`` are sorted with the events. If ``events`` is reduced to a few
    rows per day, the work per key is therefore bounded by the number of calendar days.
    """
    payload_cols = [
        name for name in events.columns if name not in (key, event_date_col)
    ]
    event_structs = events.select(
        key,
        F.col(event_date_col).alias(date_col),
        F.struct(event_date_col, *payload_cols).alias("event"),
    )
    lookup_dates = df.select(key, date_col).distinct()

    # In descending date order the next event is the last preceding one, so a single pass finds it.
    desc_window = Window.partitionBy(key).orderBy(
        F.desc_nulls_last(date_col), F.desc_nulls_last("event")
    )
    preceding = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    next_events = (
        event_structs.unionByName(lookup_dates, allowMissingColumns=True)
        .withColumn("upcoming", F.last("event", ignorenulls=True).over(preceding))
        .withColumn(
            "after_upcoming",
            F.last(F.expr("IF(event IS NULL, NULL, upcoming)"), ignorenulls=True).over(
                preceding
            ),
        )
        .filter("event IS NULL")
        .drop("event")
    )
    return df.join(next_events, [key, date_col])
