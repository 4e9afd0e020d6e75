"""Registry of jobs that run over a folder of Parquet tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from aftercare.plans.audits import queries as audits
from aftercare.plans.intake import queries as intake
from aftercare.plans.measure import queries as measure
from aftercare.plans.measure import trace
from aftercare.plans.models import queries as models
from aftercare.plans.reports import queries as reports
from aftercare.plans.upkeep import queries as upkeep
from aftercare.plans.utilization import queries as utilization
from aftercare.streaming import queries as streaming

# Each job takes a SparkSession and the data folder. Jobs that write also take an ``output`` folder.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        measure,
        intake,
        upkeep,
        reports,
        utilization,
        audits,
        models,
        streaming,
        trace,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
