"""Predictive models for new patients, trained on patients discharged before a cutoff date.

All three are penalized linear models with a coefficient per diagnosis chapter and an effect per
facility or diagnosis. Effects are stored in a table, so each group has its own at any cardinality.
Values not seen in training contribute no effect; null is treated as a regular category.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.functions.claims import (
    ACUTE,
    SNF,
    dx_chapter,
    is_stay_type,
    length_of_stay,
)
from aftercare.functions.flags import is_yes
from aftercare.functions.rates import NUMERATOR_FLAG
from aftercare.operators.skew import salted_join
from aftercare.plans.models.features import (
    RISK_FACTORS,
    age_factor,
    stay_length_factor,
    with_chapter_term,
)
from aftercare.plans.models.regression import (
    INTERCEPT,
    LEAST_SQUARES,
    LOGISTIC,
    Family,
    GroupedRegression,
    build_coefficient_table,
    logistic,
    with_score,
)
from aftercare.sources.tables import write_table
from aftercare.sources.workspace import materialize

# Status codes for discharge to home, without and with home health care.
HOME_STATUSES = ("01", "06")
MAX_SNF_DAYS = 100

# This tolerance gives a score error of about 0.001, well below the statistical noise in the data.
_STEP_TOLERANCE = 0.03


@dataclass(frozen=True)
class Predictor:
    """A model that predicts ``label``. Falls back to ``default_score`` if the training set is empty."""

    factors: Sequence[str]
    group: str
    group_penalty: float
    family: Family = LOGISTIC
    default_score: float = 0.0

    def _with_keys(self, df: DataFrame) -> DataFrame:
        # Wrap the join key in a struct to make the join null-safe.
        return with_chapter_term(df).withColumn("unit", F.struct(self.group))

    def learn(self, train_df: DataFrame, path: str) -> None:
        """Fit the model and save it as the tables ``coefficients`` and ``effects``."""
        train_df = self._with_keys(train_df).select(
            *self.factors, "term", "unit", "label"
        )
        label_mean = train_df.agg(F.avg("label")).first()[0]
        terms = [INTERCEPT]
        coefficients = [
            self.default_score if label_mean is None else self.family.link(label_mean)
        ]
        effects = train_df.filter("false").selectExpr("unit", "0D AS effect")
        if label_mean is not None and math.isfinite(coefficients[0]):
            model = GroupedRegression(
                train_df, self.factors, "term", "unit", self.group_penalty, self.family
            )
            model.fit(_STEP_TOLERANCE)
            terms = model.terms
            coefficients = model.coefficients
            effects = model.effects
        write_table(
            build_coefficient_table(train_df.sparkSession, terms, coefficients),
            f"{path}/coefficients",
        )
        write_table(effects, f"{path}/effects")

    def score(self, df: DataFrame, path: str) -> DataFrame:
        """Add a ``score`` column using the model saved at ``path``."""
        coefficients = df.sparkSession.read.parquet(f"{path}/coefficients")
        effects = df.sparkSession.read.parquet(f"{path}/effects")
        joined = salted_join(
            self._with_keys(df), effects, ["unit"], "left", self.factors
        )
        scored = with_score(joined, coefficients, self.factors, "term")
        return scored.withColumn("score", F.expr("score + coalesce(effect, 0)"))


# Facility effects vary little and are strongly regularized. Diagnosis alone can nearly determine whether care is planned.
READMISSION_PREDICTOR = Predictor(RISK_FACTORS, "facility_id", group_penalty=8.0)
PLANNED_PREDICTOR = Predictor(("age", "stay_length"), "principal_dx", group_penalty=1.0)
SNF_DAYS_PREDICTOR = Predictor(
    ("age",),
    "facility_id",
    8.0,
    LEAST_SQUARES,
    default_score=math.log(MAX_SNF_DAYS) / 2,
)


def score_readmission_risk(
    examples: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Train and save a model at ``model_path``, then predict ``risk`` for cases discharged on or after the cutoff."""
    examples = materialize(examples)
    is_training = F.col("index_discharge_date") < cutoff
    READMISSION_PREDICTOR.learn(examples.filter(is_training), model_path)
    scored = READMISSION_PREDICTOR.score(examples.filter(~is_training), model_path)
    return scored.select(
        "member_id", "case_id", NUMERATOR_FLAG, logistic(F.col("score")).alias("risk")
    )


def predict_planned_probability(
    stays: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Predict planned-admission probability for acute stays with no valid flag or discharged on or after the cutoff."""
    acute_stays = stays.filter(is_stay_type(ACUTE)).withColumns(
        {
            "known_planned_yn": F.expr(
                "IF(planned_yn IN ('Y', 'N'), planned_yn, NULL)"
            ),
            "label": is_yes("planned_yn").cast("double"),
            "age": age_factor("discharge_date"),
            "stay_length": stay_length_factor(),
            "dx_chapter": dx_chapter("principal_dx"),
        }
    )
    acute_stays = materialize(acute_stays)
    is_training = F.isnotnull("known_planned_yn") & (F.col("discharge_date") < cutoff)
    PLANNED_PREDICTOR.learn(acute_stays.filter(is_training), model_path)
    scored = PLANNED_PREDICTOR.score(acute_stays.filter(~is_training), model_path)
    return scored.select(
        "line_id",
        "known_planned_yn",
        logistic(F.col("score")).alias("planned_probability"),
    )


def predict_snf_days(stays: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Return predicted and actual days for SNF stays admitted on or after the cutoff and discharged home.

    Length of stay is skewed, so the label is log-transformed. The prediction therefore estimates the median.
    """
    home_discharges = stays.filter(
        is_stay_type(SNF) & F.col("discharge_status").isin(*HOME_STATUSES)
    )
    examples = home_discharges.filter(
        length_of_stay().between(1, MAX_SNF_DAYS)
    ).withColumns(
        {
            "label": F.log(length_of_stay()),
            "age": age_factor("admit_date"),
            "dx_chapter": dx_chapter("principal_dx"),
        }
    )
    examples = materialize(examples)
    SNF_DAYS_PREDICTOR.learn(
        examples.filter(F.col("discharge_date") < cutoff), model_path
    )
    scored = SNF_DAYS_PREDICTOR.score(
        examples.filter(F.col("admit_date") >= cutoff), model_path
    )
    predicted_days = F.least(
        F.greatest(F.exp("score"), F.lit(1.0)), F.lit(float(MAX_SNF_DAYS))
    )
    return scored.select(
        "line_id",
        length_of_stay().alias("actual_days"),
        predicted_days.alias("predicted_days"),
    )
