"""Validate and parse payer deliveries (folders of CSV files), stored as one row per text line.

Lines are validated within their partitions, and only per-file counts are shuffled. A delivery of
any size is therefore distributed across the cluster, but still accepted or rejected as a whole.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aftercare.functions.csv_fields import first_schema_error, split_fields, cast_fields
from aftercare.operators.columns import with_pushdown_barrier
from aftercare.operators.skew import salted_join
from aftercare.sources.workspace import materialize

Schemas = Mapping[str, StructType]

ROW_KEY = ("delivery_id", "line_no")

_IS_DATA_ROW = "line_no != 1 AND line_text != ''"


def _lookup_by_file(values: Mapping[str, Column], datatype: str) -> Column:
    lookup = F.lit(None).cast(datatype)
    for file_name, value in values.items():
        lookup = F.when(F.col("file_name") == file_name, value).otherwise(lookup)
    return lookup


def _with_fields(lines: DataFrame) -> DataFrame:
    return with_pushdown_barrier(lines, "fields", split_fields("line_text"))


def _with_schema_error(lines: DataFrame, schemas: Schemas) -> DataFrame:
    errors_by_file = {
        file_name: first_schema_error("fields", schema)
        for file_name, schema in schemas.items()
    }
    error = _lookup_by_file(
        errors_by_file, "struct<reason: string, field_name: string>"
    )
    return _with_fields(lines).withColumn("fault", F.when(F.expr(_IS_DATA_ROW), error))


def find_malformed_rows(lines: DataFrame, schemas: Schemas) -> DataFrame:
    """Return the data rows that violate their file's schema, each with its first error."""
    validated = _with_schema_error(
        lines.filter(F.col("file_name").isin(list(schemas))), schemas
    )
    return validated.filter("fault IS NOT NULL").select(
        "delivery_id", "file_name", "line_no", "line_text", "fault.*"
    )


def build_file_report(lines: DataFrame, schemas: Schemas) -> DataFrame:
    """Report each file's row counts and ``status``, and whether all files in its delivery are ``ok``."""
    expected_header = _lookup_by_file(
        {
            file_name: F.lit(",".join(schema.names))
            for file_name, schema in schemas.items()
        },
        "string",
    )
    return (
        _with_schema_error(lines, schemas)
        .withColumn("header", expected_header)
        .groupBy("delivery_id", "file_name")
        .agg(
            F.expr(f"count_if({_IS_DATA_ROW}) AS data_rows"),
            F.expr("IF(count(header) > 0, count(fault), NULL) AS malformed_rows"),
            F.expr(
                "IF(count(header) > 0, bool_or(line_no = 1 AND line_text = header), NULL) AS header_matches"
            ),
        )
        .selectExpr(
            "*",
            "IF(malformed_rows IS NULL, 'no_schema', IF(malformed_rows > 0, 'malformed', 'ok')) AS status",
        )
        .withColumn(
            "delivery_accepted",
            F.bool_and(F.expr("status = 'ok'")).over(Window.partitionBy("delivery_id")),
        )
    )


def summarize_rejected_deliveries(report: DataFrame) -> DataFrame:
    """Count invalid files and malformed rows per rejected delivery in a :func:`build_file_report` result."""
    invalid_by_delivery = report.filter("status != 'ok'").groupBy("delivery_id")
    return invalid_by_delivery.agg(
        F.count("*").alias("faulty_files"),
        F.sum("malformed_rows").alias("malformed_rows"),
    )


def get_rejected_ids(errors: DataFrame) -> DataFrame:
    """Return the distinct ``delivery_id`` values, materialized so Spark knows their size and broadcasts them."""
    return materialize(errors.select("delivery_id").distinct())


def parse_accepted_rows(
    lines: DataFrame, file_name: str, schema: StructType, rejected_ids: DataFrame
) -> DataFrame:
    """Parse the data rows of ``file_name`` into typed columns, skipping deliveries from :func:`get_rejected_ids`."""
    data_rows = lines.filter(F.col("file_name") == file_name).filter(_IS_DATA_ROW)
    accepted = salted_join(
        data_rows, rejected_ids, ["delivery_id"], "left_anti", ["line_no"]
    )
    return _with_fields(accepted).select(*ROW_KEY, *cast_fields("fields", schema))
