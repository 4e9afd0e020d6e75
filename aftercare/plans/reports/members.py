"""Member-level reports and member sampling for previews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.functions.claims import stay_counts
from aftercare.functions.rates import case_counts
from aftercare.parallel import parallel_map
from aftercare.plans.measure.enrollment import select_medical_coverage
from aftercare.plans.measure.run import Measure
from aftercare.schemas import MEASURE_INPUTS
from aftercare.sources.tables import Tables, write_table

# A member is sampled if the hexadecimal SHA-256 digest of their ID starts with one of these digits.
_SAMPLE_HEX_DIGITS = ("0", "1")
SAMPLE_ONE_IN = 16 // len(_SAMPLE_HEX_DIGITS)


def summarize_member_years(measure: Measure) -> DataFrame:
    """Return stay counts by type, measure outcomes and covered months for each member-year with a stay."""

    def group_by_member_year(df: DataFrame, date_col: str):
        return df.groupBy("member_id", F.year(date_col).alias("discharge_year"))

    stays = group_by_member_year(measure.stays, "discharge_date").agg(*stay_counts())
    outcomes = group_by_member_year(
        measure.denominator_cases, "index_discharge_date"
    ).agg(*case_counts())
    coverage = group_by_member_year(
        select_medical_coverage(measure.tables["coverage"]), "elig_month"
    ).agg(
        F.expr(
            "bigint(bit_count(bit_or(shiftleft(1, month(elig_month))))) AS covered_months"
        )
    )
    join_key = ["member_id", "discharge_year"]
    return (
        stays.join(outcomes, join_key, "left")
        .join(coverage, join_key, "left")
        .fillna(0)
    )


def write_member_sample(tables: Tables, output: str) -> Tables:
    """Write the measure's input tables for a one-in-eight member sample, to a folder that any job can read.

    Sampling depends only on the member ID, so it needs no join, preserves each member's full history,
    and gives a sampled member the same flags as a full run.
    """
    is_sampled = F.substring(F.sha2("member_id", 256), 1, 1).isin(*_SAMPLE_HEX_DIGITS)

    def write_sample(table_name: str) -> DataFrame:
        df = (
            tables[table_name]
            if table_name == "codes"
            else tables[table_name].filter(is_sampled)
        )
        return write_table(df, f"{output}/{table_name}.parquet")

    return parallel_map(tables["claims"].sparkSession, write_sample, MEASURE_INPUTS)
