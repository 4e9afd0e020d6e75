"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aftercare.session import temporary_settings
from aftercare.sources.stored import MicroBatch, KeyedTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``folder`` and resumes from them on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last batch."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running with trigger interval ``every`` (e.g. ``"5 minutes"``)."""
        checkpoint_path = f"{self.folder}/progress"
        writer = stream.writeStream.outputMode("update").option(
            "checkpointLocation", checkpoint_path
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(
            lambda df, batch_id: self.absorb(
                df, MicroBatch(type(self).__name__, batch_id)
            )
        ).start()


class AggregatingJob(StreamJob):
    """A job that keeps running aggregates in Spark's state store. Each batch upserts the updated aggregates.

    Suited to aggregates whose key space is bounded by the calendar. ``state_partitions`` is fixed on the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table_name: str,
        key: Sequence[str],
        state_partitions: int,
    ):
        super().__init__(spark, folder)
        self.state_partitions = state_partitions
        self.table = KeyedTable(spark, f"{folder}/{table_name}", key)

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Build the streaming aggregation, grouped by the table's key."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        # State is never evicted, so keep it in RocksDB rather than on the executor heap, unless a provider is configured.
        settings = {
            _STATE_STORE_PROVIDER_KEY: stream.sparkSession.conf.get(
                _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
            ),
            "spark.sql.shuffle.partitions": str(self.state_partitions),
        }
        # A query copies the session's settings when it starts.
        with temporary_settings(stream.sparkSession, settings):
            return super().start(self.aggregate(stream), every)

    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        if self.table.latest().holds(batch):
            # A replayed batch is already in the table, but Spark commits its state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.merge(batch_df, batch)

    def result(self) -> DataFrame:
        return self.table.read()
