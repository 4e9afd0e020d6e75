"""Load delivered files into typed tables and compute the measure flags."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from aftercare.functions.rates import FLAGS
from aftercare.parallel import parallel_map
from aftercare.plans.intake.deliveries import (
    ROW_KEY,
    Schemas,
    build_file_report,
    summarize_rejected_deliveries,
    get_rejected_ids,
    parse_accepted_rows,
)
from aftercare.plans.measure.run import Measure, readmission_flags
from aftercare.schemas import MEASURE_INPUTS
from aftercare.settings import STANDARD_SETTINGS, MeasureSettings
from aftercare.sources.csv_folder import load_csv_folder
from aftercare.sources.declared import table_name
from aftercare.sources.naming import DEFAULT_NAMING, Naming
from aftercare.sources.tables import empty_table, write_table


def load_deliveries(
    lines: DataFrame, schemas: Schemas, output: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write the file report to ``files`` and the rows of accepted deliveries to ``tables/<name>``."""
    report = write_table(build_file_report(lines, schemas), f"{output}/files")
    rejected_ids = get_rejected_ids(report.filter("NOT delivery_accepted"))

    def load_table(file_name: str) -> DataFrame:
        parsed = parse_accepted_rows(lines, file_name, schemas[file_name], rejected_ids)
        return write_table(parsed, f"{output}/tables/{table_name(file_name)}")

    tables_by_file = parallel_map(lines.sparkSession, load_table, schemas)
    return report, {
        table_name(file_name): table for file_name, table in tables_by_file.items()
    }


def flag_deliveries(
    lines: DataFrame,
    schemas: Schemas,
    output: str,
    settings: MeasureSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Load deliveries, summarize rejections in ``refused``, and write ``flags`` for all accepted claims combined.

    Delivered line ids can be duplicated or null, so the delivery id and line number identify each row.
    """
    report, tables = load_deliveries(lines, schemas, output)
    write_table(summarize_rejected_deliveries(report), f"{output}/refused")
    empty_inputs = {
        name: empty_table(lines.sparkSession, name)
        for name in MEASURE_INPUTS
        if name not in tables
    }
    measure = Measure(
        tables | empty_inputs, replace(settings, tie_break=("line_id", *ROW_KEY))
    )
    return write_table(
        measure.flagged_claims.select(*ROW_KEY, "line_id", *FLAGS), f"{output}/flags"
    )


def flag_csv_folder(
    spark: SparkSession,
    data_folder: str,
    schema_folder: str,
    output: str,
    settings: MeasureSettings = STANDARD_SETTINGS,
    naming: Naming = DEFAULT_NAMING,
) -> DataFrame:
    """Load a folder of CSV tables using their schema files, run the measure and write ``flags``.

    A missing schema or a malformed row fails the job before anything is written to ``output``.
    """
    tables = naming.adopt(load_csv_folder(spark, data_folder, schema_folder))
    return write_table(
        naming.restore(readmission_flags(tables, settings)), f"{output}/flags"
    )
