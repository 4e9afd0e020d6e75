"""Entry points that backfill the streaming jobs from a directory of Parquet tables.

Each function replays its source table in three batches, restarting the job between batches, and
returns the job's main table. If ``output`` is omitted, it writes to a new shared scratch directory.
After the backfill, a job can resume with new batches added to ``<output>/inbox``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftercare.sources.declared import schemas_by_file
from aftercare.sources.tables import TableFolder
from aftercare.sources.workspace import new_scratch_path
from aftercare.streaming.changes import CurrentClaims, CurrentSpans
from aftercare.streaming.deliveries import DeliveryIngestionJob
from aftercare.streaming.job import StreamJob
from aftercare.streaming.measure import CurrentCaseFlags
from aftercare.streaming.replay import replay
from aftercare.streaming.stays import CurrentStays, LateLines, WeeklyAdmissions
from aftercare.streaming.transfers import TransferMatcher

_LINE_COLUMNS = (
    "line_id",
    "member_id",
    "case_id",
    "admit_date",
    "discharge_date",
    "service_line",
    "received_at",
)


def _replay_by_receipt(
    rows: DataFrame, job: StreamJob, *extra_jobs: StreamJob
) -> DataFrame:
    replay(
        rows, F.unix_seconds("received_at"), f"{job.folder}/inbox", [job, *extra_jobs]
    )
    return job.result()


def stream_delivery_intake(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Ingest CSV deliveries, append each valid delivery exactly once, and maintain an ingestion ledger."""
    tables = TableFolder(spark, data)
    job = DeliveryIngestionJob(
        spark,
        output or new_scratch_path(spark, "intake"),
        schemas_by_file(tables["schema_fields"]),
    )
    replay(tables["delivery_lines"], F.col("delivery_id"), f"{job.folder}/inbox", [job])
    return job.result()


def stream_claim_changes(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Apply CDC events to the stored claims, handling out-of-order and duplicate events."""
    tables = TableFolder(spark, data)
    job = CurrentClaims(
        spark, output or new_scratch_path(spark, "current-claims"), tables["claims"]
    )
    return _replay_by_receipt(tables["claim_changes"], job)


def stream_enrollment_spans(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Update enrollment spans as retroactive changes extend, merge and split them."""
    tables = TableFolder(spark, data)
    job = CurrentSpans(
        spark, output or new_scratch_path(spark, "current-spans"), tables["coverage"]
    )
    return _replay_by_receipt(tables["coverage_changes"], job)


def stream_inpatient_stays(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Maintain one row per inpatient stay, updated incrementally as claim lines arrive."""
    tables = TableFolder(spark, data)
    job = CurrentStays(
        spark, output or new_scratch_path(spark, "current-stays"), tables
    )
    return _replay_by_receipt(
        tables["claims"].select(*_LINE_COLUMNS, "admits", "principal_dx"), job
    )


def stream_snf_transfers(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Record each hospital-to-SNF transfer as soon as both of its claims have arrived."""
    job = TransferMatcher(spark, output or new_scratch_path(spark, "transfers"))
    return _replay_by_receipt(
        TableFolder(spark, data)["claims"].select(*_LINE_COLUMNS, "snf_transfer_yn"),
        job,
    )


def stream_measure_flags(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Update case flags as claims arrive, retracting flags that later claims invalidate."""
    tables = TableFolder(spark, data)
    job = CurrentCaseFlags(
        spark, output or new_scratch_path(spark, "current-flags"), tables
    )
    return _replay_by_receipt(tables["claims"], job)


def stream_weekly_admissions(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Aggregate inpatient volume by discharge week and write late-arriving lines to a separate table."""
    output = output or new_scratch_path(spark, "weekly")
    jobs = WeeklyAdmissions(spark, output), LateLines(spark, f"{output}/late")
    return _replay_by_receipt(TableFolder(spark, data)["claims"], *jobs)
