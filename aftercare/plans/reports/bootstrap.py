"""Cluster bootstrap confidence intervals for the yearly rate, accounting for members with multiple cases."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.functions.rates import case_counts

_SCHEMA = "discharge_year int, denominator long, numerator long, rate double, rate_low double, rate_high double"


def bootstrap_yearly_rates(
    denominator_cases: DataFrame, num_resamples: int = 10_000, seed: int = 0
) -> DataFrame:
    """Return each year's rate with a 95% percentile interval from resampling that year's members.

    Members with the same case and readmission counts are interchangeable. Spark therefore
    aggregates each year to a frequency table of those two counts, usually a few dozen rows. One
    multinomial draw from it is equivalent to resampling all members with replacement, so the cost
    of resampling does not grow with the number of members.
    """
    frequencies = (
        denominator_cases.groupBy(
            F.year("index_discharge_date").alias("discharge_year"), "member_id"
        )
        .agg(*case_counts())
        .groupBy("discharge_year", "denominator", "numerator")
        .count()
    )

    # Nested so that it is serialized with the task and executors don't need this package installed.
    def resample(year_table: pa.Table) -> pa.Table:
        year_table = year_table.sort_by(
            [("denominator", "ascending"), ("numerator", "ascending")]
        )
        members, cases, readmissions = (
            year_table[name].to_numpy()
            for name in ("count", "denominator", "numerator")
        )
        draws = np.random.default_rng(seed).multinomial(
            members.sum(), members / members.sum(), num_resamples
        )
        low, high = np.percentile((draws @ readmissions) / (draws @ cases), [2.5, 97.5])
        denominator = members @ cases
        numerator = members @ readmissions
        return pa.table(
            {
                "discharge_year": year_table["discharge_year"][:1],
                "denominator": [denominator],
                "numerator": [numerator],
                "rate": [numerator / denominator],
                "rate_low": [low],
                "rate_high": [high],
            }
        )

    return frequencies.groupBy("discharge_year").applyInArrow(resample, _SCHEMA)
