"""Read and write folders of CSV tables, each paired with a schema file of the same name.

A table ``<name>.csv`` is a single file, or a folder of files that each have a header. Files are split
across tasks unless the table has a quoted value containing a line break. Multiline CSV is not
splittable, so each file is read by one task; deliver large multiline tables as many files.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from aftercare.functions.csv_fields import field_error_conditions, cast_field
from aftercare.parallel import parallel_map
from aftercare.sources import files
from aftercare.sources.declared import (
    SchemaError,
    format_schema_file,
    parse_schema_file,
    table_name,
)
from aftercare.sources.tables import Tables
from aftercare.sources.workspace import materialize

# RFC 4180 with a header: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ROWS_PER_FILE = 1_000_000
# Matches a non-blank line with no unclosed quote. Without multiLine, Spark would skip blank lines instead of rejecting them.
_COMPLETE_ROW_PATTERN = (
    r'^(?![\x00- ]*+\z)(?:(?:(?:"[^"]*+")++|[^",][^,]*+)?+(?:,|\z))*+\z'
)


def _validate_field(raw_col: Column, field: StructField, path: str) -> Column:
    value = cast_field(raw_col, field)
    for reason, condition in field_error_conditions(raw_col, field).items():
        message = F.concat(
            F.lit(f"MALFORMED_RECORD in {path}: {reason} in {field.name}: "), raw_col
        )
        value = F.when(condition, F.raise_error(message)).otherwise(value)
    return value.alias(field.name)


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parse a whole CSV table once and materialize a typed copy that supports column pruning.

    Fields are matched by position, and empty strings become null. The job fails on a row with the wrong
    number of fields, a malformed number or date, or a missing value in a non-nullable field.
    """
    lines = spark.read.text(path).filter("value != ''")
    is_multiline = not lines.filter(
        ~F.col("value").rlike(_COMPLETE_ROW_PATTERN)
    ).isEmpty()
    raw_columns = [f"field_{i}" for i in range(len(schema))]
    reader = spark.read.schema(", ".join(f"{name} string" for name in raw_columns))
    raw_df = (
        reader.options(**_CSV_OPTIONS, mode="FAILFAST", multiLine=is_multiline)
        .csv(path)
        .fillna("")
    )
    return materialize(
        raw_df.select(
            *[
                _validate_field(F.col(name), field, path)
                for name, field in zip(raw_columns, schema)
            ]
        )
    )


def read_schema_file(spark: SparkSession, path: str) -> StructType:
    """Read and parse a schema file."""
    if not files.exists(spark, path):
        raise SchemaError(f"There is no schema file {path}")
    return parse_schema_file(files.read_text(spark, path))


def load_csv_folder(
    spark: SparkSession, data_folder: str, schema_folder: str
) -> Tables:
    """Load every CSV table in a folder, failing on a missing schema or a malformed row."""
    data_files = [
        name for name in files.list_names(spark, data_folder) if name.endswith(".csv")
    ]
    if not data_files:
        raise FileNotFoundError(f"No CSV table in {data_folder}")
    schemas = {
        name: read_schema_file(spark, f"{schema_folder}/{name}") for name in data_files
    }
    loaded = parallel_map(
        spark,
        lambda name: load_csv(spark, f"{data_folder}/{name}", schemas[name]),
        data_files,
    )
    return {table_name(name): table for name, table in loaded.items()}


def export_csv_folder(
    spark: SparkSession,
    tables: Tables,
    schemas: Mapping[str, StructType],
    data_folder: str,
    schema_folder: str,
) -> None:
    """Write the declared fields of each table in ``schemas`` as CSV, along with its schema file."""

    def export_table(name: str) -> None:
        writer = (
            tables[name]
            .select(*schemas[name].names)
            .write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE)
        )
        # Quote all fields so that a row consisting of a single null isn't written as a blank line, which readers skip.
        writer.csv(f"{data_folder}/{name}.csv", quoteAll=True)
        files.create_text(
            spark, f"{schema_folder}/{name}.csv", format_schema_file(schemas[name])
        )

    parallel_map(spark, export_table, schemas)
