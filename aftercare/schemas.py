"""Explicit schemas of the input tables. The library never uses schema inference."""

from collections.abc import Mapping

CLAIMS = {
    "line_id": "bigint",
    "member_id": "string",
    "case_id": "string",
    "discharge_status": "string",
    "admit_date": "date",
    "discharge_date": "date",
    "snf_transfer_yn": "string",
    "planned_eligible_yn": "string",
    "planned_yn": "string",
    "readmit_potential_yn": "string",
    "readmit_yn": "string",
    "readmit_case_id": "string",
    "admits": "bigint",
    "principal_dx": "string",
    "service_line": "string",
    "facility_id": "string",
    "received_at": "timestamp",
}
MEMBERS = {"member_id": "string", "dob": "date"}
COVERAGE = {"member_id": "string", "elig_month": "date", "cover_medical": "string"}
CODES = {"code": "string"}
CHANGE_METADATA = {"change_id": "bigint", "change_type": "string"}

TABLES = {
    "claims": CLAIMS,
    "members": MEMBERS,
    "coverage": COVERAGE,
    "codes": CODES,
    "claim_changes": CHANGE_METADATA | CLAIMS,
    "coverage_changes": CHANGE_METADATA | COVERAGE | {"received_at": "timestamp"},
    "delivery_lines": {
        "delivery_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "schema_fields": {
        "file_name": "string",
        "field_no": "int",
        "field_name": "string",
        "datatype": "string",
        "nullable": "string",
    },
}

MEASURE_INPUTS = ("claims", "members", "coverage", "codes")

# The payload of a claim line: every column except its key and receipt timestamp.
CLAIM_CONTENT_COLUMNS = tuple(
    name for name in CLAIMS if name not in ("line_id", "received_at")
)
CLAIM_FLAGS = tuple(name for name in CLAIMS if name.endswith("_yn"))

# Claim columns that are used in reports but do not affect any flag.
NON_MEASURE_COLUMNS = ("facility_id", "received_at")
MEASURE_INPUT_COLUMNS = {
    table: tuple(name for name in TABLES[table] if name not in NON_MEASURE_COLUMNS)
    for table in MEASURE_INPUTS
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {datatype}" for name, datatype in schema.items())
