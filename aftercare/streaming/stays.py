"""Incremental aggregations over a stream of claim lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aftercare.functions.claims import is_inpatient, stay_type
from aftercare.functions.dates import utc_date
from aftercare.plans.measure.stays import (
    STAY_KEY,
    get_birth_dates,
    meets_min_age,
    with_exclusion_flag,
    filter_stay_lines,
)
from aftercare.settings import STANDARD_SETTINGS, MeasureSettings
from aftercare.sources.stored import (
    AppendTable,
    MicroBatch,
    KeyedTable,
    month_partition_expr,
)
from aftercare.sources.tables import Tables
from aftercare.streaming.job import AggregatingJob, StreamJob

LATE_THRESHOLD_DAYS = 90

_STAY_COLUMNS = (
    "line_id",
    "member_id",
    "case_id",
    "admit_date",
    "discharge_date",
    "stay_type",
    "ip_denom_exclusion_yn",
    "candidate_lines",
)


def _deduplicate_stay_lines(lines: DataFrame, key: Sequence[str]) -> DataFrame:
    value_cols = [
        name
        for name in lines.columns
        if name not in (*key, "admits", "candidate_lines")
    ]
    # Bitwise NOT reverses the sort order of line_id, so max picks the most admits, then the lowest ID.
    top_line = F.max(
        F.struct("admits", F.bitwise_not("line_id").alias("rank"), *value_cols)
    ).alias("kept")
    deduped_df = lines.groupBy(*key).agg(
        top_line, F.sum("candidate_lines").alias("candidate_lines")
    )
    return deduped_df.select(*key, "kept.*", "candidate_lines").drop("rank")


class CurrentStays(StreamJob):
    """Maintain one row per inpatient stay, updated incrementally as claim lines arrive.

    The table is the job's only state, and each micro-batch rewrites only the discharge-month partitions
    it touches. ``members`` and ``codes`` are static; birth dates are computed when the job first starts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Tables,
        settings: MeasureSettings = STANDARD_SETTINGS,
    ):
        super().__init__(spark, folder)
        self.codes = tables["codes"]
        self.settings = settings
        birth_dates_table = KeyedTable(spark, f"{folder}/births", ["member_id"])
        birth_dates_table.create(get_birth_dates(tables["members"]))
        self.births = birth_dates_table.read()
        self.stays = KeyedTable(
            spark, f"{folder}/stays", STAY_KEY, month_partition_expr("discharge_date")
        )

    def absorb(self, rows: DataFrame, batch: MicroBatch) -> None:
        enriched_df = filter_stay_lines(rows).withColumns(
            {"stay_type": stay_type(), "candidate_lines": F.lit(1)}
        )
        lines_df = with_exclusion_flag(enriched_df, self.codes).select(
            *_STAY_COLUMNS, "admits"
        )
        stays_df = (
            _deduplicate_stay_lines(lines_df, STAY_KEY)
            .join(self.births, "member_id")
            .filter(meets_min_age(self.settings))
        )
        self.stays.fold(stays_df.drop("dob"), _deduplicate_stay_lines, batch)

    def result(self) -> DataFrame:
        return self.stays.read().select(*_STAY_COLUMNS)


def _filter_discharged_lines(claims_df: DataFrame) -> DataFrame:
    return claims_df.filter(is_inpatient() & F.isnotnull("discharge_date"))


def _is_late() -> Column:
    # Derive lateness from the row's own dates. A watermark would make it depend on batch boundaries.
    return F.datediff(utc_date("received_at"), "discharge_date") > LATE_THRESHOLD_DAYS


class WeeklyAdmissions(AggregatingJob):
    """Aggregate inpatient volume by discharge week and stay type, counting late-arriving lines separately."""

    def __init__(self, spark: SparkSession, folder: str):
        # Two state partitions suffice: tasks pre-aggregate before the shuffle, and state is three rows per week.
        super().__init__(
            spark, folder, "totals", ["week_start", "stay_type"], state_partitions=2
        )

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        week_start = F.date_sub("discharge_date", F.weekday("discharge_date"))
        return (
            _filter_discharged_lines(stream_df)
            .withColumn("late", _is_late())
            .groupBy(week_start.alias("week_start"), stay_type().alias("stay_type"))
            .agg(
                F.expr("count_if(NOT late) AS timely_lines"),
                F.expr("count_if(late) AS late_lines"),
                F.expr("sum(IF(late, 0, coalesce(admits, 0))) AS timely_admits"),
            )
        )


class LateLines(StreamJob):
    """Append the lines that :class:`WeeklyAdmissions` counts as late to a separate table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lines = AppendTable(spark, f"{folder}/lines")

    def absorb(self, rows: DataFrame, batch: MicroBatch) -> None:
        self.lines.append(_filter_discharged_lines(rows).filter(_is_late()), batch)

    def result(self) -> DataFrame:
        return self.lines.read()
