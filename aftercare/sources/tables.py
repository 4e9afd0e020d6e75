"""Parquet tables with declared schemas."""

from collections import ChainMap
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from aftercare.schemas import TABLES, to_ddl

Tables = Mapping[str, DataFrame]


class TableFolder(Tables):
    """Maps names to the tables at ``<folder>/<name>.parquet``, opening each lazily on first access.

    A table exposes only the declared columns present in its files. A job that needs a missing column
    then fails at analysis time, instead of silently reading nulls as it would with a fixed schema.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)

    def _open(self, name: str) -> DataFrame:
        declared_types = TABLES[name]
        path = f"{self._folder}/{name}.parquet"
        df = self._spark.read.parquet(path)
        actual_columns = {column.lower() for column in df.columns}
        read_schema = {
            column: datatype
            for column, datatype in declared_types.items()
            if column in actual_columns
        }
        return (
            df
            if df.dtypes == list(read_schema.items())
            else self._spark.read.schema(to_ddl(read_schema)).parquet(path)
        )


def with_tables(tables: Tables, **overrides: DataFrame) -> Tables:
    """Return a view of ``tables`` with the named tables added or overridden."""
    return ChainMap(overrides, tables)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the schema of the named input table."""
    return spark.range(0).selectExpr(
        *[
            f"CAST(NULL AS {datatype}) AS {column}"
            for column, datatype in TABLES[name].items()
        ]
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.parquet(path, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)
