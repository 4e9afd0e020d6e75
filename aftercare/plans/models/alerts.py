"""Monitor nursing facilities for increased readmissions with a risk-adjusted CUSUM chart (Steiner et al., 2000)."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftercare.functions.rates import case_counts


def compute_quarterly_alerts(
    cases: DataFrame, odds_ratio: float = 2.0, alert_threshold: float = 20.0
) -> DataFrame:
    """Test, per facility and quarter, whether the odds of readmission are ``odds_ratio`` times the expected odds.

    Each case must have a facility-independent ``risk``. The CUSUM statistic, ``evidence``, is the cumulative
    product of the quarterly likelihood ratios. It is floored at 1 so that good past performance cannot
    mask a later increase, and it resets after an ``alert``.
    """

    def update_cusum(acc: Column, ratio: Column) -> Column:
        return F.greatest(
            F.when(acc < alert_threshold, acc).otherwise(1.0) * ratio, F.lit(1.0)
        )

    # The window is applied after aggregation, when each facility has one row per quarter.
    cumulative_window = Window.partitionBy("facility_id").orderBy("discharge_quarter")
    likelihood_ratio = F.exp(
        F.col("numerator") * math.log(odds_ratio) - F.col("log_scale")
    )
    return (
        cases.filter("facility_id IS NOT NULL")
        .groupBy(
            "facility_id",
            F.trunc("index_discharge_date", "quarter").alias("discharge_quarter"),
        )
        .agg(
            *case_counts(),
            F.sum("risk").alias("expected"),
            F.sum(F.log1p((odds_ratio - 1) * F.col("risk"))).alias("log_scale"),
        )
        .withColumn(
            "evidence",
            F.aggregate(
                F.collect_list(likelihood_ratio).over(cumulative_window),
                F.lit(1.0),
                update_cusum,
            ),
        )
        .withColumn("alert", F.col("evidence") >= alert_threshold)
        .drop("log_scale")
    )
