"""Run the measure on Parquet tables with warehouse-specific table and column names."""

from pyspark.sql import DataFrame, SparkSession

from aftercare.parallel import parallel_map
from aftercare.plans.measure.run import readmission_flags
from aftercare.plans.upkeep.batches import BatchedRun
from aftercare.schemas import MEASURE_INPUTS
from aftercare.settings import STANDARD_SETTINGS, MeasureSettings
from aftercare.sources import files
from aftercare.sources.naming import DEFAULT_NAMING, Naming
from aftercare.sources.tables import write_table


def flag_warehouse(
    spark: SparkSession,
    data_folder: str,
    output: str,
    naming: Naming = DEFAULT_NAMING,
    settings: MeasureSettings = STANDARD_SETTINGS,
    batch_count: int | None = None,
) -> DataFrame:
    """Run the measure on the tables ``<data_folder>/<name>.parquet``, and write ``flags`` using the warehouse's key.

    A missing table or column fails the job before anything is written to ``output``. If
    ``batch_count`` is set, the job runs as a :class:`BatchedRun` and resumes when called again.
    """
    paths = {
        name: f"{data_folder}/{name}.parquet"
        for name in map(naming.table, MEASURE_INPUTS)
    }
    existing_names = [name for name, path in paths.items() if files.exists(spark, path)]
    tables = naming.adopt(
        parallel_map(
            spark, lambda name: spark.read.parquet(paths[name]), existing_names
        )
    )
    if batch_count:
        batched_run = BatchedRun(tables, f"{output}/batches", batch_count, settings)
        batched_run.run()
        flags = batched_run.result()
    else:
        flags = readmission_flags(tables, settings)
    return write_table(naming.restore(flags), f"{output}/flags")
