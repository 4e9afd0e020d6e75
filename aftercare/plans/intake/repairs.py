"""Normalize padding, case and dots in ids, flags and codes that the measure would silently fail to match."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftercare.functions.ascii import ascii_lower, ascii_upper
from aftercare.parallel import parallel_map
from aftercare.schemas import CLAIM_FLAGS, MEASURE_INPUTS
from aftercare.sources.tables import Tables, write_table

_DIAGNOSIS_COLUMNS = ("principal_dx", "code")
_UPPER_CASE_COLUMNS = ("member_id", "cover_medical", *CLAIM_FLAGS)
_REPAIR_LOG_TABLE = "repairs"
_CELL_CHANGE_TYPE = "struct<column_name: string, old_value: string, new_value: string>"


def repair_column(name: str) -> Column:
    """Normalize a string column, converting empty strings to null. The operation is idempotent."""
    normalized = F.trim(name)
    if name in _DIAGNOSIS_COLUMNS:
        code = F.trim(F.replace(F.col(name), F.lit(".")))
        # Values that are still not alphanumeric are free text, so leave them unchanged.
        normalized = F.when(
            code.rlike(r"^[A-Za-z0-9]*\z"), ascii_upper(code)
        ).otherwise(F.col(name))
    elif name in _UPPER_CASE_COLUMNS:
        normalized = ascii_upper(normalized)
    elif name == "service_line":
        normalized = F.concat(
            ascii_upper(F.left(normalized, F.lit(1))),
            ascii_lower(F.substr(normalized, F.lit(2))),
        )
    elif name == "discharge_status":
        normalized = F.when(
            normalized.rlike(r"^[0-9]\z"), F.concat(F.lit("0"), normalized)
        ).otherwise(normalized)
    return F.nullif(normalized, F.lit(""))


def _text_columns(df: DataFrame) -> list[str]:
    return [name for name, datatype in df.dtypes if datatype == "string"]


def repair_table(df: DataFrame) -> DataFrame:
    """Apply :func:`repair_column` to every string column, preserving all rows and other columns."""
    return df.withColumns({name: repair_column(name) for name in _text_columns(df)})


def _changed_cells(table_name: str, df: DataFrame) -> DataFrame:
    cells = [
        F.struct(F.lit(name), F.col(name), repair_column(name)).cast(_CELL_CHANGE_TYPE)
        for name in _text_columns(df)
    ]
    unpivoted = df.select(
        F.lit(table_name).alias("table_name"), F.inline(F.array(*cells))
    )
    return unpivoted.filter("old_value IS DISTINCT FROM new_value")


def build_repair_log(tables: Tables) -> DataFrame:
    """Count the repaired rows by table, column, old value and new value."""
    changes = reduce(
        DataFrame.union, [_changed_cells(name, tables[name]) for name in MEASURE_INPUTS]
    )
    return changes.groupBy(*changes.columns).agg(F.count("*").alias("repaired_rows"))


def write_repaired_tables(tables: Tables, output: str) -> DataFrame:
    """Write the repaired measure inputs to a folder that any job can read, and return the ``repairs`` log."""
    output_tables = {_REPAIR_LOG_TABLE: build_repair_log(tables)} | {
        f"{name}.parquet": repair_table(tables[name]) for name in MEASURE_INPUTS
    }
    spark = tables["claims"].sparkSession
    return parallel_map(
        spark,
        lambda name: write_table(output_tables[name], f"{output}/{name}"),
        output_tables,
    )[_REPAIR_LOG_TABLE]
