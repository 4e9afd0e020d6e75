"""Schemas that senders declare for their CSV files."""

import csv
import io
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

DATATYPES = {"string": StringType(), "long": LongType(), "date": DateType()}
SCHEMA_FILE_HEADER = ("name", "datatype", "nullable")

_MAX_DECLARED_FIELDS = 100_000


class SchemaError(ValueError):
    """Raised when a declared schema is missing or invalid."""


def _build_schema(fields: Iterable[Sequence[str]]) -> StructType:
    schema = StructType()
    for name, datatype, nullable in fields:
        if datatype not in DATATYPES:
            raise SchemaError(
                f"Field {name!r} has the datatype {datatype!r}; known are {', '.join(DATATYPES)}"
            )
        if name in schema.names:
            raise SchemaError(f"Field {name!r} is declared twice")
        schema.add(StructField(name, DATATYPES[datatype], nullable.lower() != "false"))
    return schema


def schemas_by_file(schema_fields: DataFrame) -> dict[str, StructType]:
    """Build a schema for each ``file_name`` from a table with one row per declared field."""
    fields = schema_fields.select(
        "file_name", "field_no", "field_name", "datatype", "nullable"
    )
    rows = fields.take(_MAX_DECLARED_FIELDS + 1)
    if len(rows) > _MAX_DECLARED_FIELDS:
        raise SchemaError(f"More than {_MAX_DECLARED_FIELDS} fields are declared")
    return {
        file_name: _build_schema(row[2:] for row in field_rows)
        for file_name, field_rows in groupby(
            sorted(set(rows)), key=lambda row: row.file_name
        )
    }


def parse_schema_file(text: str) -> StructType:
    """Parse a schema from CSV text with the columns ``name``, ``datatype`` and ``nullable``."""
    reader = csv.DictReader(io.StringIO(text, newline=""), restval="")
    if not set(SCHEMA_FILE_HEADER) <= set(reader.fieldnames or ()):
        raise SchemaError(
            f"A schema file needs the columns {', '.join(SCHEMA_FILE_HEADER)}"
        )
    return _build_schema(
        [row[column] for column in SCHEMA_FILE_HEADER] for row in reader
    )


def format_schema_file(schema: StructType) -> str:
    """Serialize a schema to CSV text; the inverse of :func:`parse_schema_file`."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    writer.writerow(SCHEMA_FILE_HEADER)
    writer.writerows(
        (field.name, field.dataType.typeName(), str(field.nullable).lower())
        for field in schema
    )
    return buffer.getvalue()


def table_name(file_name: str) -> str:
    """Return a CSV file's stem as its table name. The stem must be a valid folder name."""
    stem = file_name.removesuffix(".csv")
    if not stem or stem.startswith(".") or any(char in stem for char in "/\\:"):
        raise SchemaError(f"{file_name!r} is not a plain file name")
    return stem
