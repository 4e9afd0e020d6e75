"""Risk model features that are available at hospital discharge."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftercare.functions.claims import ACUTE, dx_chapter, is_stay_type, length_of_stay
from aftercare.functions.dates import age_years
from aftercare.functions.flags import is_yes
from aftercare.functions.rates import NUMERATOR_FLAG
from aftercare.plans.measure.attribution import attribute_cases
from aftercare.plans.measure.run import Measure

RISK_FACTORS = ("age", "stay_length", "prior_stays")

_REFERENCE_AGE = 78
_MAX_STAY_DAYS = 30
_PRIOR_STAY_LOOKBACK_DAYS = 365
_MAX_PRIOR_STAYS = 5


def age_factor(date_column: str) -> Column:
    """Return age as of ``date_column``, centered on the reference age and scaled to decades."""
    return (age_years(date_column, "dob") - _REFERENCE_AGE) / 10


def stay_length_factor() -> Column:
    """Return length of stay in tens of days, clipped so that open stays and reversed dates don't dominate."""
    return F.least(F.greatest(length_of_stay(), F.lit(0)), F.lit(_MAX_STAY_DAYS)) / 10


def with_chapter_term(examples: DataFrame) -> DataFrame:
    """Add ``term``, the model term name for the row's ``dx_chapter``."""
    return examples.withColumn("term", F.concat(F.lit("dx_"), "dx_chapter"))


def _count_prior_stays(stays: DataFrame) -> DataFrame:
    """Count acute discharges in the preceding year, up to a cap, for each member and acute discharge date."""
    member_window = Window.partitionBy("member_id").orderBy(
        F.unix_date("discharge_date")
    )
    prior_count = F.coalesce(
        F.sum("count").over(member_window.rangeBetween(-_PRIOR_STAY_LOOKBACK_DAYS, -1)),
        F.lit(0),
    )
    daily_counts = (
        stays.filter(is_stay_type(ACUTE)).groupBy("member_id", "discharge_date").count()
    )
    return daily_counts.select(
        "member_id",
        "discharge_date",
        F.least(prior_count, F.lit(_MAX_PRIOR_STAYS)).alias("prior_stays"),
    )


def risk_examples(measure: Measure) -> DataFrame:
    """Return each denominator case with its index stay's risk factors and ``dx_chapter``, and its outcome as ``label``."""
    feature_exprs = {
        "age": age_factor("discharge_date"),
        "stay_length": stay_length_factor(),
        "dx_chapter": dx_chapter("principal_dx"),
    }
    index_stays = measure.denominator_stays.join(
        _count_prior_stays(measure.stays), ["member_id", "discharge_date"]
    )
    feature_columns = [*RISK_FACTORS, "dx_chapter"]
    return (
        attribute_cases(
            index_stays.withColumns(feature_exprs),
            measure.tables["claims"],
            measure.settings,
            feature_columns,
        )
        .withColumnsRenamed({f"index_{name}": name for name in feature_columns})
        .withColumn("label", is_yes(NUMERATOR_FLAG).cast("double"))
    )
