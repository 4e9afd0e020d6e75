"""Resumable batch execution of the measure."""

from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.parallel import parallel_map
from aftercare.plans.measure.run import readmission_flags
from aftercare.schemas import NON_MEASURE_COLUMNS
from aftercare.settings import STANDARD_SETTINGS, MeasureSettings
from aftercare.sources import files
from aftercare.sources.stored import StagedPartitions, PartitionedTable
from aftercare.sources.tables import Tables, with_tables

_TERMS_FILE = "terms.txt"
_MEMBER_KEYED_TABLES = ("claims", "members", "coverage")


class BatchedRun:
    """Runs the measure in batches of members, writing and committing each batch independently.

    Batches are partitioned by member rather than by date, because the rules need a member's full
    history. A new run snapshots its inputs once, partitioned by batch. Each batch therefore reads only
    its own partition, and a resumed run sees the same rows even if the source tables have changed.

    All progress is stored in ``output``: to resume, create the run again with the same arguments
    and call :meth:`run`.
    """

    def __init__(
        self,
        tables: Tables,
        output: str,
        batch_count: int = 4,
        settings: MeasureSettings = STANDARD_SETTINGS,
    ):
        if batch_count < 1:
            raise ValueError("A run needs at least one batch")
        self.tables = tables
        self.output = output
        self.batch_count = batch_count
        self.settings = settings
        self._spark = tables["claims"].sparkSession
        self._flags = PartitionedTable(self._spark, f"{output}/flags", "batch_no")
        self._recording = Lock()
        self._agree_on_terms()
        self._dealt = parallel_map(self._spark, self._deal, _MEMBER_KEYED_TABLES)

    def _agree_on_terms(self) -> None:
        path = f"{self.output}/{_TERMS_FILE}"
        run_config = f"{self.batch_count} batches with {self.settings}"
        if not files.exists(self._spark, path):
            files.create_text(self._spark, path, run_config)
        elif (saved_config := files.read_text(self._spark, path)) != run_config:
            raise ValueError(f"The run in {self.output} was begun as {saved_config}")

    def _deal(self, name: str) -> DataFrame:
        snapshot = PartitionedTable(
            self._spark, f"{self.output}/inputs/{name}", "batch_no"
        )
        if not snapshot.exists():
            # Use a different hash from Spark's shuffle hash, or a batch would fill only some shuffle partitions.
            batch_no = F.pmod(F.xxhash64("member_id"), F.lit(self.batch_count))
            snapshot.commit(
                snapshot.write(
                    self.tables[name]
                    .drop(*NON_MEASURE_COLUMNS)
                    .withColumn("batch_no", batch_no)
                )
            )
        return snapshot.read()

    def pending(self) -> list[int]:
        """Return the numbers of the batches that have not been committed."""
        committed = self._flags.partitions()
        return [
            batch_no
            for batch_no in range(self.batch_count)
            if str(batch_no) not in committed
        ]

    def write(self, batch_no: int) -> StagedPartitions:
        """Compute and stage one batch. It stays pending until committed, and a retry replaces it."""
        batch_inputs = {
            name: df.filter(F.col("batch_no") == batch_no)
            for name, df in self._dealt.items()
        }
        flags = readmission_flags(
            with_tables(self.tables, **batch_inputs), self.settings
        )
        return self._flags.write(
            flags.withColumn("batch_no", F.lit(batch_no)), [batch_no]
        )

    def record(self, staged: StagedPartitions) -> None:
        """Commit a staged batch, marking it as complete."""
        with self._recording:
            self._flags.commit(staged)

    def run(self, max_workers: int = 2) -> list[int]:
        """Run the pending batches concurrently to keep the cluster busy, and return their batch numbers."""
        return list(
            parallel_map(
                self._spark,
                lambda batch_no: self.record(self.write(batch_no)),
                self.pending(),
                max_workers,
            )
        )

    def result(self) -> DataFrame:
        """Return the flags for all lines with their ``batch_no``. Raises ``RuntimeError`` if any batch is pending."""
        if pending := self.pending():
            raise RuntimeError(f"Batches {pending} are not complete")
        return self._flags.read()
