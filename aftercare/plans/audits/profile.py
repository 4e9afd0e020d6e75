"""Column profiling for reviewing the inputs before a run."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from aftercare.sources.tables import Tables

# SQL templates that losslessly encode each type as a long, which groups faster than a string.
_AS_LONG = {
    "bigint": "{}",
    "int": "bigint({})",
    "date": "bigint(unix_date({}))",
    "timestamp": "unix_micros({})",
}


def _values(table: DataFrame, field: StructField, column_index: int) -> DataFrame:
    column = f"`{field.name}`"
    long_template = _AS_LONG.get(field.dataType.simpleString())
    number_sql, text_sql = (
        (long_template.format(column), "NULL") if long_template else ("NULL", column)
    )
    return table.selectExpr(
        f"{column_index} AS column_no",
        f"bigint({number_sql}) AS number",
        f"string({text_sql}) AS text",
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Profile every column: row, null and exact distinct counts, plus padding and maximum length for strings.

    Each column is scanned separately and pre-aggregated to value counts before the shuffle. All
    statistics are then computed from the distinct values.
    """
    columns = [
        (name, table, field) for name, table in tables.items() for field in table.schema
    ]
    values = reduce(
        DataFrame.union,
        [_values(table, field, i) for i, (_, table, field) in enumerate(columns)],
    )
    statistics = (
        values.groupBy("column_no", "number", "text")
        .count()
        .groupBy("column_no")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(number IS NULL AND text IS NULL, count, 0)) AS null_values"),
            F.expr("count(number) + count(text) AS distinct_values"),
            F.expr(
                "sum(IF(startswith(text, ' ') OR endswith(text, ' '), count, 0)) AS padded"
            ),
            F.expr("max(length(text)) AS max_length"),
        )
    )
    column_metadata = [
        F.struct(
            *map(F.lit, (i, name, field.name, isinstance(field.dataType, StringType)))
        )
        for i, (name, _, field) in enumerate(columns)
    ]
    # Left join from the metadata so that the columns of an empty table still appear in the profile.
    return (
        values.sparkSession.range(1)
        .select(
            F.inline(F.array(*column_metadata)).alias(
                "column_no", "table_name", "column_name", "is_text"
            )
        )
        .join(statistics, "column_no", "left")
        .fillna(0, ["row_count", "null_values", "distinct_values", "padded"])
        .withColumn("padded", F.expr("IF(is_text, padded, NULL)"))
        .drop("column_no", "is_text")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], one_in: int = 100
) -> DataFrame:
    """Return the values that occur in at least ``1 / one_in`` of a column's non-null rows, with exact counts."""
    non_null_counts = df.agg(
        F.create_map(
            *[part for name in columns for part in (F.lit(name), F.count(name))]
        )
    ).scalar()
    return (
        df.unpivot([], list(columns), "column_name", "heavy_value")
        .filter("heavy_value IS NOT NULL")
        .groupBy("column_name", "heavy_value")
        .agg(F.count("*").alias("lines_estimate"))
        .filter(
            F.col("lines_estimate") * one_in
            >= F.element_at(non_null_counts, F.col("column_name"))
        )
    )
