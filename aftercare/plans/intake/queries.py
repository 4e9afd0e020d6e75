"""Intake jobs over a folder of Parquet tables. ``output`` defaults to a new shared scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from aftercare.plans.intake.deliveries import (
    find_malformed_rows,
    get_rejected_ids,
    parse_accepted_rows,
)
from aftercare.plans.intake.loading import (
    flag_csv_folder,
    flag_deliveries,
    load_deliveries,
)
from aftercare.plans.intake.repairs import write_repaired_tables
from aftercare.plans.intake.validation import split_claims
from aftercare.schemas import MEASURE_INPUTS
from aftercare.sources.csv_folder import export_csv_folder
from aftercare.sources.declared import schemas_by_file
from aftercare.sources.tables import TableFolder, write_table
from aftercare.sources.workspace import new_scratch_path


def scan_csv_strict(
    spark: SparkSession, data: str, file_name: str = "claims.csv"
) -> DataFrame:
    """Parse all delivered files named ``file_name`` into typed rows, rejecting any file with a malformed row."""
    tables = TableFolder(spark, data)
    lines = tables["delivery_lines"]
    schema = schemas_by_file(tables["schema_fields"])[file_name]
    return parse_accepted_rows(
        lines,
        file_name,
        schema,
        get_rejected_ids(find_malformed_rows(lines, {file_name: schema})),
    )


def quarantine_malformed_rows(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Quarantine every malformed row with its error reason, so that the sender can correct it."""
    tables = TableFolder(spark, data)
    malformed = find_malformed_rows(
        tables["delivery_lines"], schemas_by_file(tables["schema_fields"])
    )
    return write_table(
        malformed, f"{output or new_scratch_path(spark, 'malformed')}/quarantine"
    )


def load_table_set(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the valid deliveries as typed tables, and return a report on every delivered file."""
    tables = TableFolder(spark, data)
    schemas = schemas_by_file(tables["schema_fields"])
    report, _ = load_deliveries(
        tables["delivery_lines"],
        schemas,
        output or new_scratch_path(spark, "deliveries"),
    )
    return report


def measure_deliveries(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Accept or reject each delivery as a whole, and run the measure on the combined accepted data."""
    tables = TableFolder(spark, data)
    schemas = schemas_by_file(tables["schema_fields"])
    return flag_deliveries(
        tables["delivery_lines"],
        schemas,
        output or new_scratch_path(spark, "deliveries"),
    )


def measure_from_csv_folder(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Export the four input tables as CSV with schema files, and run the measure from the export alone."""
    tables = TableFolder(spark, data)
    output = output or new_scratch_path(spark, "csv")
    declared_schemas = schemas_by_file(tables["schema_fields"])
    schemas = {name: declared_schemas[f"{name}.csv"] for name in MEASURE_INPUTS}
    export_csv_folder(spark, tables, schemas, f"{output}/data", f"{output}/schemas")
    return flag_csv_folder(spark, f"{output}/data", f"{output}/schemas", output)


def validate_claims(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Split the claims into accepted and quarantined lines, and return each quarantined line's rule violations."""
    tables = TableFolder(spark, data)
    _, quarantine = split_claims(
        tables["claims"],
        tables["members"],
        output or new_scratch_path(spark, "validated"),
    )
    return quarantine.select("line_id", "reasons")


def standardize_inputs(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the measure's inputs with normalized ids, flags and codes, and return the repair log."""
    return write_repaired_tables(
        TableFolder(spark, data), output or new_scratch_path(spark, "standardized")
    )
