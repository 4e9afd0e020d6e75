"""Prevent repeated evaluation of expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate the expression only once per row.

    Predicate pushdown inlines an ordinary column's expression into every filter that references it.
    Wrapping the expression in a generator (``explode``) prevents this.
    """
    return df.withColumn(col_name, F.explode(F.array(expr)))
