"""Column expressions for classifying and summarizing claim lines and stays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inpatient service line codes. Any inpatient line that is neither SNF nor rehab is acute.
INPATIENT_PREFIX = "I"
REHAB_LINES = ("I11b", "I11c")
SNF_LINE = "I31"

# Service line prefix for each care category.
SERVICE_PREFIXES = {
    "inpatient": INPATIENT_PREFIX,
    "outpatient": "O",
    "doctor": "P",
    "pharmacy": "R",
}

# Stay types and their short names used in report columns.
ACUTE = "IP_Acute"
SNF = "SNF"
REHAB = "IP_Rehab"
STAY_TYPES = {"acute": ACUTE, "snf": SNF, "rehab": REHAB}
OTHER_SERVICE = "Other"


def is_inpatient() -> Column:
    """Return true for an inpatient claim line."""
    return F.startswith("service_line", F.lit(INPATIENT_PREFIX))


def is_snf_line() -> Column:
    """Return true for a claim line billed by a skilled nursing facility."""
    return F.col("service_line") == SNF_LINE


def stay_type() -> Column:
    """Return the stay type of an inpatient claim line."""
    return (
        F.when(is_snf_line(), SNF)
        .when(F.col("service_line").isin(*REHAB_LINES), REHAB)
        .otherwise(ACUTE)
    )


def service_group() -> Column:
    """Return the stay type for inpatient lines and ``Other`` for all remaining lines."""
    return F.when(is_inpatient(), stay_type()).otherwise(OTHER_SERVICE)


def is_stay_type(expected_type: str) -> Column:
    """Return true for a stay of the given type."""
    return F.equal_null("stay_type", F.lit(expected_type))


def length_of_stay() -> Column:
    """Return the days from admission to discharge; negative if the dates are reversed."""
    return F.datediff("discharge_date", "admit_date")


def stay_counts() -> list[Column]:
    """Return the aggregate expressions ``acute_stays``, ``snf_stays`` and ``rehab_stays``."""
    return [
        F.count_if(is_stay_type(type_code)).alias(f"{name}_stays")
        for name, type_code in STAY_TYPES.items()
    ]


def dx_chapter(diagnosis: Column | str) -> Column:
    """Return the first character of a diagnosis code, or ``unknown`` if the code is null or empty."""
    return F.when(F.length(diagnosis) > 0, F.substring(diagnosis, 1, 1)).otherwise(
        "unknown"
    )
