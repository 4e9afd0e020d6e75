"""Forecast the final counts of recent months from historical claims development (the chain-ladder method)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftercare.functions.claims import is_snf_line
from aftercare.functions.dates import first_day_of, month_number, utc_date
from aftercare.functions.flags import is_yes
from aftercare.functions.rates import NUMERATOR_FLAG, rate
from aftercare.plans.measure.attribution import attribute_cases
from aftercare.plans.measure.run import Measure
from aftercare.plans.reports.case_review import (
    READMISSION_JOIN_KEY,
    get_first_readmissions,
)
from aftercare.settings import STANDARD_SETTINGS, MeasureSettings
from aftercare.sources.tables import Tables
from aftercare.sources.workspace import materialize

_CASE_KEY = ["member_id", "case_id"]
_COUNT_COLUMNS = ("denominator", "numerator")


def compute_case_lags(
    tables: Tables, settings: MeasureSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Return each denominator case's discharge ``month`` and its reporting lags in months.

    ``denominator_lag`` runs until both the index line and the first SNF line are received. ``numerator_lag``
    also requires the readmission line, and is null if there is no readmission.
    """
    measure = Measure(tables, settings, carry=["received_at"])
    claims = tables["claims"]
    index_stays = measure.denominator_stays.join(
        get_first_readmissions(measure.stays, "received_at"),
        READMISSION_JOIN_KEY,
        "left",
    )
    snf_receipts = (
        claims.filter(is_snf_line())
        .groupBy(_CASE_KEY)
        .agg(F.min("received_at").alias("snf_at"))
    )
    cases = attribute_cases(
        index_stays, claims, settings, ["received_at", "target"]
    ).join(snf_receipts, _CASE_KEY)
    month = month_number("index_discharge_date")

    def compute_lag(*receipt_cols: str) -> Column:
        received_date = utc_date(
            F.greatest("index_received_at", "snf_at", *receipt_cols)
        )
        return F.greatest(month_number(received_date) - month, F.lit(0))

    readmission_lag = F.when(
        is_yes(NUMERATOR_FLAG), compute_lag("index_target.received_at")
    )
    return cases.select(
        month.alias("month"),
        compute_lag().alias("denominator_lag"),
        readmission_lag.alias("numerator_lag"),
    )


def _development_factors(lag_counts: DataFrame, kind: str) -> Column:
    """Return the age-to-age development ``factor`` for each ``age``, pooled over all months at least that old."""
    return (
        lag_counts.selectExpr(f"{kind}_lag AS lag", "age_months", "count")
        .filter("lag <= age_months")
        .withColumn("age", F.explode(F.sequence("lag", "age_months")))
        .groupBy("age")
        .agg(
            F.expr(
                "coalesce(sum(count) / sum(count) FILTER (WHERE lag < age), 1) AS factor"
            )
        )
        .agg(F.sort_array(F.collect_list(F.struct("age", "factor"))))
        .scalar()
    )


def _completed_count_sql(kind: str) -> str:
    remaining_factors = f"filter({kind}_growth, step -> step.age > age_months)"
    return f"aggregate({remaining_factors}, double({kind}), (cases, step) -> cases * step.factor) AS completed_{kind}"


def estimate_completed_counts(lags: DataFrame, last_receipt: Column) -> DataFrame:
    """Return observed and projected final counts per month up to ``last_receipt``, from :func:`compute_case_lags`."""
    lags_with_age = lags.withColumn(
        "age_months", month_number(last_receipt) - F.col("month")
    ).filter("age_months >= 0")
    # After this aggregation, the row count is bounded by the date range rather than the number of cases.
    lag_counts = materialize(lags_with_age.groupBy(*lags_with_age.columns).count())
    count_exprs = [
        F.expr(f"sum(IF({kind}_lag IS NULL, 0, count)) AS {kind}")
        for kind in _COUNT_COLUMNS
    ]
    return (
        lag_counts.groupBy(first_day_of("month").alias("discharge_month"), "age_months")
        .agg(*count_exprs)
        .withColumns(
            {
                f"{kind}_growth": _development_factors(lag_counts, kind)
                for kind in _COUNT_COLUMNS
            }
        )
        .selectExpr(
            "discharge_month",
            "age_months",
            *_COUNT_COLUMNS,
            *map(_completed_count_sql, _COUNT_COLUMNS),
        )
        .withColumn(
            "completed_rate", rate("completed_numerator", "completed_denominator")
        )
    )
