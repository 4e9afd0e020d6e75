"""Stay timelines: episodes, transitions and the nightly census.

Each window here runs over one row per calendar day, so its size doesn't depend on how many
stays a member or facility has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftercare.functions.claims import SNF, STAY_TYPES, is_stay_type, stay_counts
from aftercare.functions.flags import first_matching_label
from aftercare.functions.rates import rate

_NO_NEXT_STAY = "none"


def _filter_valid_date_ranges(stays: DataFrame) -> DataFrame:
    return stays.filter("admit_date <= discharge_date")


def merge_episodes(stays: DataFrame) -> DataFrame:
    """Merge a member's stays that overlap or are at most one day apart into one row per episode."""
    daily_stays = (
        _filter_valid_date_ranges(stays)
        .groupBy("member_id", "admit_date")
        .agg(
            F.max("discharge_date").alias("reach"),
            F.min_by("line_id", "discharge_date").alias("line_id"),
            *stay_counts(),
        )
    )
    member_window = Window.partitionBy("member_id").orderBy("admit_date")
    max_prior_discharge = F.max("reach").over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_episode_start = F.when(
        F.datediff("admit_date", max_prior_discharge) <= 1, None
    ).otherwise(F.col("admit_date"))
    return (
        daily_stays.withColumn("opening_day", new_episode_start)
        .withColumn("episode_start", F.max("opening_day").over(member_window))
        .groupBy("member_id", "episode_start")
        .agg(
            F.max("reach").alias("episode_end"),
            *[F.sum(f"{name}_stays").alias(f"{name}_stays") for name in STAY_TYPES],
            F.min_by("line_id", "admit_date").alias("first_line_id"),
        )
    )


def count_transitions(stays: DataFrame) -> DataFrame:
    """Count transitions between stay types, banded by the gap between the two stays.

    A stay's successor is the next longer stay with the same admit date. The longest is followed by
    the first stay on the member's next admit date.
    """
    day_window = Window.partitionBy("member_id", "admit_date").orderBy("discharge_date")
    admission = F.struct("admit_date", "stay_type")
    window_columns = {
        "next": F.lead(admission).over(day_window),
        "opener": F.first(admission).over(day_window),
    }
    ordered = _filter_valid_date_ranges(stays).withColumns(window_columns)
    first_on_next_date = F.lead("opener").over(
        Window.partitionBy("member_id").orderBy("admit_date")
    )
    transitions = ordered.filter("next IS NOT NULL").union(
        ordered.filter("next IS NULL").withColumn("next", first_on_next_date)
    )

    gap = F.datediff("next.admit_date", "discharge_date")
    bands = {
        _NO_NEXT_STAY: gap.isNull(),
        "overlap": gap < 0,
        "direct": gap <= 1,
        "within_30": gap <= 30,
    }
    return (
        transitions.groupBy(
            F.col("stay_type").alias("from_type"),
            F.coalesce("next.stay_type", F.lit(_NO_NEXT_STAY)).alias("to_type"),
            first_matching_label(bands, "later").alias("gap_band"),
        )
        .agg(F.count("*").alias("stays"))
        .withColumn(
            "share", rate("stays", F.sum("stays").over(Window.partitionBy("from_type")))
        )
    )


def nightly_census(stays: DataFrame, cutoff_date: Column) -> DataFrame:
    """Count active SNF stays and new admissions per facility and night, through ``cutoff_date``.

    To avoid exploding each stay into nights, admissions and discharges are netted per day. A
    running sum gives the occupancy, which is forward-filled until the next day with a change.
    """
    snf_stays = stays.filter(is_stay_type(SNF)).filter(
        "facility_id IS NOT NULL AND admit_date < discharge_date"
    )
    daily_changes = (
        snf_stays.selectExpr(
            "facility_id",
            "stack(2, admit_date, 1, discharge_date, -1) AS (day, change)",
        )
        .groupBy("facility_id", "day")
        .agg(
            F.sum("change").alias("change"),
            F.expr("count_if(change > 0) AS admissions"),
        )
    )
    facility_window = Window.partitionBy("facility_id").orderBy("day")
    interval_end = F.least(
        F.date_sub(F.lead("day").over(facility_window), 1), cutoff_date
    )
    return (
        daily_changes.withColumns(
            {"stays": F.sum("change").over(facility_window), "until": interval_end}
        )
        .filter("stays > 0 AND day <= until")
        .withColumn("night", F.expr("explode(sequence(0, datediff(until, day)))"))
        .selectExpr(
            "facility_id",
            "date_add(day, night) AS census_date",
            "stays",
            "IF(night = 0, admissions, 0) AS admissions",
        )
    )
