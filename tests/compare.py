"""Helpers for comparing Spark results with DuckDB query results and expected rows."""

from collections import Counter, namedtuple
from collections.abc import Iterable
from datetime import datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aftercare.schemas import TABLES
from aftercare.statements import load_statement


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame through Arrow, so that it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the tables in ``data_dir`` and return the rows as named tuples."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.execute(sql)
        row_type = namedtuple("Row", [column[0] for column in result.description])
        return [row_type(*row) for row in result.fetchall()]


def run_statement(data_dir: str, name: str) -> list[tuple]:
    """Run one of the library's SQL statements in DuckDB and return its rows."""
    return query_duckdb(data_dir, load_statement(name))


def _split_exact_and_approx(row: tuple) -> tuple[tuple, tuple]:
    """Split a row into values to compare exactly and floats to compare within a tolerance."""
    exact_values = [value for value in row if not isinstance(value, float)]
    exact_reprs = [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in exact_values
    ]
    return tuple(exact_reprs), tuple(value for value in row if isinstance(value, float))


def assert_rows(
    actual: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    actual_rows = sorted(map(_split_exact_and_approx, actual.collect()))
    expected_rows = sorted(map(_split_exact_and_approx, expected))
    actual_keys = Counter(key for key, _ in actual_rows)
    expected_keys = Counter(key for key, _ in expected_rows)
    missing = list(expected_keys - actual_keys)
    extra = list(actual_keys - expected_keys)
    assert (
        not missing and not extra
    ), f"{len(missing)} missing, as {missing[:3]}; {len(extra)} extra, as {extra[:3]}"
    for (key, actual_floats), (_, expected_floats) in zip(
        actual_rows, expected_rows, strict=True
    ):
        if actual_floats != expected_floats:
            assert actual_floats == pytest.approx(
                expected_floats, rel=tolerance
            ), f"{key}: {actual_floats}, not {expected_floats}"
