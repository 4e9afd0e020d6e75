"""Point-in-time history of a patient's prior care, as known on the hospital discharge date.

The lines received so far and the lookback window depend only on the discharge date. Lines are
therefore pre-aggregated by day and diagnosis, then collected into one array of days per member and
discharge date. Each stay filters that array to the days before its own admission. This limits a line's
fan-out to about a year of discharge dates, however many stays its member has.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.functions.claims import SERVICE_PREFIXES
from aftercare.functions.dates import first_day_of, utc_date
from aftercare.operators.skew import many_to_many_join
from aftercare.parallel import run_concurrently
from aftercare.plans.measure.enrollment import with_enrollment_window
from aftercare.plans.measure.index import select_index_stays
from aftercare.settings import STANDARD_SETTINGS, MeasureSettings
from aftercare.sources.workspace import materialize

_DISCHARGE_KEY = ["member_id", "discharge_date"]
_LOOKBACK_CONDITION = (
    "received_on <= discharge_date AND day >= window_start AND day < last_admit_date"
)


def _collect_lookback_days(discharges: DataFrame, claims: DataFrame) -> DataFrame:
    """Collect a ``days`` array per discharge with daily line counts, service types and first-seen diagnoses."""
    lines = claims.withColumns(
        {"day": F.col("admit_date"), "received_on": utc_date("received_at")}
    )
    lines = lines.dropna(subset=["member_id", "day"])
    service_flags = [
        F.bool_or(F.col("service_line").startswith(prefix)).alias(service)
        for service, prefix in SERVICE_PREFIXES.items()
    ]
    daily_care = lines.groupBy("member_id", "day", "received_on").agg(
        F.count("*").alias("lines"), *service_flags
    )
    diagnoses = lines.filter("principal_dx != ''").groupBy(
        "member_id", "day", "principal_dx"
    )
    daily_care, diagnoses = run_concurrently(
        claims.sparkSession,
        lambda: materialize(daily_care),
        lambda: materialize(diagnoses.agg(F.min("received_on").alias("received_on"))),
    )

    def join_lookback(facts: DataFrame, salt_col: str) -> DataFrame:
        return many_to_many_join(
            facts, discharges, ["member_id"], "inner", [salt_col]
        ).filter(_LOOKBACK_CONDITION)

    aggregations = [
        F.sum("lines").alias("lines"),
        *[F.bool_or(service).alias(service) for service in SERVICE_PREFIXES],
    ]
    first_seen = (
        join_lookback(diagnoses, "principal_dx")
        .groupBy(*_DISCHARGE_KEY, "principal_dx")
        .agg(F.min("day").alias("day"))
    )
    new_diagnoses = first_seen.groupBy(*_DISCHARGE_KEY, "day").agg(
        F.count("*").alias("diagnoses"),
        F.collect_set(F.substring("principal_dx", 1, 1)).alias("chapters"),
    )
    care_days = (
        join_lookback(daily_care, "day")
        .groupBy(*_DISCHARGE_KEY, "day")
        .agg(*aggregations)
    )
    days = care_days.unionByName(new_diagnoses, allowMissingColumns=True)
    return days.groupBy(*_DISCHARGE_KEY).agg(
        F.collect_list(F.struct(*days.drop(*_DISCHARGE_KEY).columns)).alias("days")
    )


def build_lookback_histories(
    stays: DataFrame, claims: DataFrame, settings: MeasureSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Summarize care and diagnoses from the start of each index stay's enrollment window until its admission."""
    index_stays = with_enrollment_window(select_index_stays(stays, settings), settings)
    window_start = first_day_of("first_month").alias("window_start")
    index_stays = materialize(
        index_stays.select("line_id", *_DISCHARGE_KEY, "admit_date", window_start)
    )
    discharges = index_stays.groupBy(*_DISCHARGE_KEY, "window_start").agg(
        F.max("admit_date").alias("last_admit_date")
    )

    def build_sum_expr(field: str) -> str:
        return f"aggregate(earlier.{field}, 0L, (total, part) -> total + coalesce(part, 0))"

    return (
        index_stays.join(
            _collect_lookback_days(discharges, claims), _DISCHARGE_KEY, "left"
        )
        .withColumn(
            "earlier",
            F.expr("coalesce(filter(days, known -> known.day < admit_date), array())"),
        )
        .selectExpr(
            "line_id",
            f"{build_sum_expr('lines')} AS history_lines",
            *[
                f"bigint(size(filter(earlier.{service}, had -> had))) AS {service}_dates"
                for service in SERVICE_PREFIXES
            ],
            f"{build_sum_expr('diagnoses')} AS diagnoses",
            "sort_array(array_distinct(flatten(array_compact(earlier.chapters)))) AS dx_chapters",
            "datediff(admit_date, array_max(earlier.day)) AS days_since_care",
        )
    )
