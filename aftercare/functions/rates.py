"""Rates and confidence intervals for flagged cases."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aftercare.functions.flags import is_yes

# Names of the measure's output columns.
FLAG_PREFIX = "snfrm_"
NUMERATOR_FLAG = "snfrm_numer_yn"
DENOMINATOR_FLAG = "snfrm_denom_yn"
FLAGS = (NUMERATOR_FLAG, DENOMINATOR_FLAG)

Z_95 = 1.96


def case_counts() -> list[Column]:
    """Return the aggregate expressions ``denominator`` and ``numerator``, which count rows with each flag set."""
    return [
        F.count_if(is_yes(DENOMINATOR_FLAG)).alias("denominator"),
        F.count_if(is_yes(NUMERATOR_FLAG)).alias("numerator"),
    ]


def rate(
    numerator: Column | str = "numerator", denominator: Column | str = "denominator"
) -> Column:
    """Return ``numerator / denominator``, or null where the denominator is 0."""
    return F.try_divide(numerator, denominator)


def wilson_bounds(
    successes: Column, trials: Column, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the Wilson score interval, with a bound of exactly 0 or 1 when the observed proportion is 0 or 1."""
    centre = successes + z * z / 2
    margin = z * F.sqrt(successes / trials * (trials - successes) + z * z / 4)
    denominator = trials + z * z
    return (
        F.when(successes == 0, 0.0).otherwise((centre - margin) / denominator),
        F.when(successes == trials, 1.0).otherwise((centre + margin) / denominator),
    )
