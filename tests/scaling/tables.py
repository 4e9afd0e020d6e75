"""Generate large claims tables from a template row. All member data is synthetic."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftercare import TableFolder
from tests.builders import make_claim, write_tables


def generate_claim_lines(
    spark: SparkSession, folder: Path, num_rows: int, **column_exprs: str
) -> DataFrame:
    """Return Parquet-backed claim lines numbered from 0, overriding columns with SQL expressions over ``line_id``."""
    template_df = TableFolder(
        spark, write_tables(folder / "pattern", claims=[make_claim("A", 0, 1)])
    )["claims"]
    df = (
        spark.range(num_rows)
        .toDF("line_id")
        .crossJoin(F.broadcast(template_df.drop("line_id")))
    )
    df.withColumns(
        {name: F.expr(sql) for name, sql in column_exprs.items()}
    ).write.parquet(str(folder / "lines"))
    return spark.read.parquet(str(folder / "lines"))
