"""Validation rules that a claim line must pass before it is included in a run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftercare.functions.claims import is_inpatient
from aftercare.functions.flags import any_of, matching_labels
from aftercare.operators.skew import salted_join
from aftercare.parallel import parallel_map
from aftercare.schemas import CLAIM_FLAGS
from aftercare.sources.tables import write_table
from aftercare.sources.workspace import materialize


def _rule_violations() -> dict[str, Column]:
    return {
        "unknown_member": F.expr("member_id IS NULL OR unlisted"),
        "missing_date": F.expr("admit_date IS NULL OR discharge_date IS NULL"),
        "reversed_dates": F.expr("discharge_date < admit_date"),
        "missing_service_line": F.expr("coalesce(service_line, '') = ''"),
        "missing_case": is_inpatient() & F.isnull("case_id"),
        "bad_flag": any_of(
            F.expr(f"coalesce({flag}, '') NOT IN ('Y', 'N')") for flag in CLAIM_FLAGS
        ),
        "bad_status": ~F.col("discharge_status").rlike(r"^[0-9]{2}\z"),
    }


def split_claims(
    claims: DataFrame, members: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """Write each line either to ``accepted`` or to ``quarantine`` with its ``reasons``, and return both tables.

    Claims are joined to the ids missing from ``members`` rather than to the full table. There are
    usually few enough to broadcast, which avoids shuffling the wide claims table.
    """
    # Spark would push an anti join below the aggregation, sending all lines of a skewed member id to one task.
    member_ids = claims.selectExpr("member_id", "true AS unlisted").union(
        members.selectExpr("member_id", "false")
    )
    unknown_ids = materialize(
        member_ids.groupBy("member_id")
        .agg(F.every("unlisted").alias("unlisted"))
        .filter("unlisted")
    )
    joined = salted_join(claims, unknown_ids, ["member_id"], "left", ["line_id"])
    violations = _rule_violations()
    is_invalid = F.coalesce(any_of(violations.values()), F.lit(False))
    output_tables = {
        "accepted": joined.filter(~is_invalid).select(*claims.columns),
        "quarantine": joined.filter(is_invalid).select(
            *claims.columns, matching_labels(violations).alias("reasons")
        ),
    }
    written = parallel_map(
        claims.sparkSession,
        lambda name: write_table(output_tables[name], f"{output}/{name}"),
        output_tables,
    )
    return written["accepted"], written["quarantine"]
