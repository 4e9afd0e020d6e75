"""Hospital readmissions after a transfer to a skilled nursing facility (SNF), measured on Spark."""

from aftercare.operators.reconcile import count_differences, list_differences
from aftercare.plans.intake.loading import flag_csv_folder
from aftercare.plans.intake.warehouse import flag_warehouse
from aftercare.plans.measure.decorator import ClaimDecorator, ReadmissionDecorator
from aftercare.plans.measure.run import Measure, readmission_flags
from aftercare.plans.upkeep.batches import BatchedRun
from aftercare.plans.upkeep.golden import check_against_golden
from aftercare.session import build_session
from aftercare.settings import MeasureSettings
from aftercare.sources.csv_folder import load_csv_folder
from aftercare.sources.naming import Naming
from aftercare.sources.tables import TableFolder

__all__ = [
    "BatchedRun",
    "ClaimDecorator",
    "Measure",
    "MeasureSettings",
    "Naming",
    "ReadmissionDecorator",
    "TableFolder",
    "build_session",
    "check_against_golden",
    "count_differences",
    "flag_csv_folder",
    "flag_warehouse",
    "list_differences",
    "load_csv_folder",
    "readmission_flags",
]
