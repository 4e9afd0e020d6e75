"""Post-discharge follow-up, derived from dates alone rather than the supplied ``readmit_case_id`` links."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftercare.functions.claims import ACUTE, is_stay_type
from aftercare.functions.dates import utc_date
from aftercare.operators.joins import join_upcoming
from aftercare.operators.ranking import top_n_per_group
from aftercare.operators.skew import salted_join
from aftercare.plans.measure.index import is_index_stay, select_index_stays
from aftercare.settings import STANDARD_SETTINGS, MeasureSettings

_BLOCK_BITS = 6


def last_receipt_date(claims: DataFrame) -> Column:
    """Return the data cutoff: the UTC date on which the latest claim line was received."""
    return claims.agg(utc_date(F.max("received_at"))).scalar()


def find_readmissions_by_date(
    discharges: DataFrame, stays: DataFrame, min_gap_days: int
) -> DataFrame:
    """Add ``next``: the member's first other acute stay admitted at least ``min_gap_days`` after the discharge."""
    acute_stays = stays.filter(is_stay_type(ACUTE)).select(
        "member_id", "admit_date", "line_id", "case_id"
    )
    # A same-day stay or one with reversed dates can match itself, so keep two candidates per day.
    candidates = top_n_per_group(
        acute_stays, ["member_id", "admit_date"], ["line_id"], 2, "place"
    )
    admissions = candidates.withColumn(
        "latest_discharge", F.date_sub("admit_date", min_gap_days)
    )
    joined = join_upcoming(
        discharges, admissions, "member_id", "discharge_date", "latest_discharge"
    )
    return joined.withColumn(
        "next", F.expr("IF(upcoming.line_id = line_id, after_upcoming, upcoming)")
    )


def dated_readmissions(
    stays: DataFrame, settings: MeasureSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Match each acute stay to the next one in its risk window and check whether the supplied flag agrees."""
    gap = F.datediff("next.admit_date", "discharge_date")
    return (
        find_readmissions_by_date(
            stays.filter(is_stay_type(ACUTE)), stays, min_gap_days=0
        )
        .withColumn("next", F.when(gap <= settings.risk_window_days, F.col("next")))
        .select(
            "line_id",
            F.col("next.line_id").alias("next_line_id"),
            F.col("next.case_id").alias("next_case_id"),
            gap.alias("gap_days"),
            (F.col("readmitted") == F.isnotnull("next")).alias("flag_agrees"),
        )
    )


def readmission_curve(
    stays: DataFrame, cutoff_date: Column, follow_up_days: int = 90
) -> DataFrame:
    """Compute the daily Kaplan-Meier estimate of the share of transferred patients not yet readmitted.

    A stay with no readmission by ``cutoff_date`` is censored on that date.
    """
    exit_counts = (
        find_readmissions_by_date(stays.filter(is_index_stay()), stays, min_gap_days=1)
        .withColumn("last_day", cutoff_date)
        .groupBy(
            F.expr(
                f"least(datediff(least(next.admit_date, last_day), discharge_date), {follow_up_days + 1}) AS exit_day"
            ),
            F.expr("(next.admit_date <= last_day) IS TRUE AS returned"),
        )
        .count()
    )
    life_table = (
        exit_counts.withColumn(
            "day_no",
            F.expr(
                f"explode(filter(sequence(1, {follow_up_days}), day -> day <= exit_day))"
            ),
        )
        .groupBy("day_no")
        .agg(
            F.sum("count").alias("at_risk"),
            F.expr("sum(IF(day_no = exit_day AND returned, count, 0)) AS readmitted"),
            F.expr("sum(IF(day_no = exit_day AND NOT returned, count, 0)) AS censored"),
        )
    )
    # The life table has at most `follow_up_days` rows, so an unpartitioned window is safe.
    survival = F.product(F.expr("1 - readmitted / at_risk")).over(
        Window.orderBy("day_no")
    )
    return life_table.withColumn("still_out", survival)


def lines_in_risk_windows(
    claims: DataFrame, stays: DataFrame, settings: MeasureSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Match claim lines to the most recent index stay whose risk window contains their admit date.

    Each window is truncated where the member's next one starts, so no line matches two. The range
    join uses 64-day bins to avoid comparing windows and lines across the member's whole history.
    """

    def date_bin(date_col: str) -> Column:
        return F.shiftright(F.unix_date(date_col), _BLOCK_BITS)

    next_start = F.lead("risk_window_start").over(
        Window.partitionBy("member_id").orderBy("risk_window_start")
    )
    risk_windows = (
        select_index_stays(stays, settings)
        .groupBy("member_id", "risk_window_start", "risk_window_end")
        .agg(F.min("line_id").alias("index_line_id"))
        .withColumn(
            "risk_window_end", F.least("risk_window_end", F.date_sub(next_start, 1))
        )
        .withColumn(
            "block",
            F.explode(
                F.sequence(date_bin("risk_window_start"), date_bin("risk_window_end"))
            ),
        )
    )
    lines = claims.select(
        "line_id",
        "member_id",
        "admit_date",
        "service_line",
        date_bin("admit_date").alias("block"),
    )
    return (
        salted_join(lines, risk_windows, ["member_id", "block"], "inner", ["line_id"])
        .filter("admit_date BETWEEN risk_window_start AND risk_window_end")
        .selectExpr(
            "line_id",
            "service_line",
            "index_line_id",
            "datediff(admit_date, risk_window_start) AS days_after",
        )
    )
