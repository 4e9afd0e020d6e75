"""Streaming ingestion of complete CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftercare.parallel import parallel_map
from aftercare.plans.intake.deliveries import (
    Schemas,
    build_file_report,
    get_rejected_ids,
    parse_accepted_rows,
)
from aftercare.sources.declared import table_name
from aftercare.sources.stored import AppendTable, MicroBatch
from aftercare.streaming.job import StreamJob

_LEDGER_COUNT_COLUMNS = {
    "claims.csv": "claim_rows",
    "members.csv": "member_rows",
    "coverage.csv": "coverage_rows",
    "codes.csv": "code_rows",
}


class DeliveryIngestionJob(StreamJob):
    """Appends each valid delivery to the typed tables exactly once, and records every delivery in a ledger.

    All lines of a delivery must arrive in the same batch.
    """

    def __init__(self, spark: SparkSession, folder: str, schemas: Schemas):
        super().__init__(spark, folder)
        self.schemas = schemas
        self.tables = {
            name: AppendTable(spark, f"{folder}/tables/{table_name(name)}")
            for name in schemas
        }
        self.files = AppendTable(spark, f"{folder}/files")
        self.ledger = AppendTable(spark, f"{folder}/ledger")

    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        report = self.files.append(build_file_report(batch_df, self.schemas), batch)
        rejected_ids = get_rejected_ids(report.filter("NOT delivery_accepted"))

        def ingest_file(file_name: str) -> DataFrame:
            parsed_df = parse_accepted_rows(
                batch_df, file_name, self.schemas[file_name], rejected_ids
            )
            return self.tables[file_name].append(parsed_df, batch)

        # Ledger counts come from the rows actually written, not from the report's expected counts.
        entries = report.select("delivery_id", "status")
        for file_name, written_df in parallel_map(
            self.spark, ingest_file, self.schemas
        ).items():
            lineage_df = written_df.select(
                "delivery_id", F.lit(file_name).alias("file_name")
            )
            entries = entries.unionByName(lineage_df, allowMissingColumns=True)
        invalid_file_count = F.count_if(F.col("status") != "ok")
        count_cols = [
            F.count_if(F.col("file_name") == name).alias(column)
            for name, column in _LEDGER_COUNT_COLUMNS.items()
        ]
        status_cols = [
            (invalid_file_count == 0).alias("accepted"),
            invalid_file_count.alias("faulty_files"),
        ]
        self.ledger.append(
            entries.groupBy("delivery_id").agg(*status_cols, *count_cols), batch
        )

    def result(self) -> DataFrame:
        return self.ledger.read()
