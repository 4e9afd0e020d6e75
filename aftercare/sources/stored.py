"""Mutable Parquet tables backed by a commit log.

Every write goes to a new folder, which becomes visible only once a small commit file, written
last, references it. An interrupted job therefore leaves the table unchanged, readers never see
partial writes, and no file is overwritten or deleted. Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aftercare.operators.changes import DELETED, SEQUENCE
from aftercare.operators.ranking import first_per_group
from aftercare.operators.sieve import BloomFilter
from aftercare.operators.skew import (
    TASK_ROWS,
    find_skewed_buckets,
    split_count,
    shuffle_partitions,
    task_count,
)
from aftercare.session import clone_session
from aftercare.sources import files
from aftercare.sources.tables import write_table
from aftercare.sources.workspace import new_scratch_path

_PARTITION_COLUMN = "part_no"
_SPLIT_COLUMN = "_piece"
_IS_NEW_COLUMN = "_is_new"
_MAX_FILES_PER_TASK = 16
_MAX_OPEN_FILES = 32

# Reduces a DataFrame to one row per value of the given key columns, preserving all columns.
Reducer = Callable[[DataFrame, Sequence[str]], DataFrame]


class MicroBatch(NamedTuple):
    """Identifies a micro-batch of a stream, so that tables can skip replays of committed batches."""

    stream: str
    number: int

    @property
    def label(self) -> str:
        """The key of this batch's folder in a commit."""
        return f"{self.stream}#{self.number}"


@dataclass(frozen=True)
class Commit:
    """A table snapshot: its schema, its data folders by label, and the last committed batch of each stream."""

    number: int = 0
    schema: dict | None = None
    folders: dict[str, str] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    part_by: str | None = None

    def holds(self, batch: MicroBatch | None) -> bool:
        """Return True if the batch has already been committed."""
        return batch is not None and batch.number <= self.batches.get(batch.stream, -1)


class StoredTable:
    """Base class that implements the commit log for all stored table types."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def latest(self) -> Commit:
        """Return the latest commit, or an empty commit numbered 0 if there is none."""
        version = self._latest_number()
        return (
            Commit(
                **json.loads(files.read_text(self.spark, self._commit_path(version)))
            )
            if version
            else Commit()
        )

    def exists(self) -> bool:
        """Return True if the table has at least one commit."""
        return files.exists(self.spark, self._commit_path(1))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits don't affect the returned DataFrame."""
        commit = self.latest()
        return self._scan(self._schema(commit), commit.folders.values())

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned data folders, which a retention policy may expire once no job is running."""
        referenced = {
            folder.partition("/")[0] for folder in self.latest().folders.values()
        }
        written = files.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}" for name in written if name not in referenced
        ]

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _latest_number(self) -> int:
        # Commit numbers are contiguous, so an exponential search finds the latest without listing them all.
        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _schema(self, commit: Commit) -> StructType:
        if commit.schema is None:
            raise FileNotFoundError(f"No table has been committed at {self.path}")
        return StructType.fromJson(commit.schema)

    def _scan(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/data/{folder}" for folder in folders if folder]
        if not paths:
            return self.spark.range(0).select(
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
            )
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*paths).select(*schema.names)

    def _write(self, rows: DataFrame, partition_by: str | None = None) -> str:
        folder = f"write_id=w{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/data/{folder}", partitionBy=partition_by)
        return folder

    def _write_parts(
        self, rows: DataFrame, column: str, values: Iterable[object] = ()
    ) -> dict[str, str]:
        """Write rows partitioned by ``column`` and return the folders by value. Any ``values`` without rows map to ''."""
        folder = self._write(rows, column)
        names = files.list_names(self.spark, f"{self.path}/data/{folder}")
        return {str(value): "" for value in values} | {
            name.partition("=")[2]: f"{folder}/{name}" for name in names
        }

    def _commit(
        self,
        base: Commit,
        schema: StructType,
        folders: Mapping[str, str],
        batch: MicroBatch | None = None,
    ) -> None:
        batches = base.batches | ({batch.stream: batch.number} if batch else {})
        commit = Commit(
            base.number + 1, schema.jsonValue(), dict(folders), batches, base.part_by
        )
        files.create_text(
            self.spark, self._commit_path(commit.number), json.dumps(asdict(commit))
        )


class AppendTable(StoredTable):
    """An append-only table. Once ``max_batches`` earlier batches accumulate, they are compacted into one folder."""

    def __init__(self, spark: SparkSession, path: str, max_batches: int = 64):
        super().__init__(spark, path)
        self.max_batches = max_batches

    def append(self, rows: DataFrame, batch: MicroBatch) -> DataFrame:
        """Append a batch, unless it is a replay of the stream's last one, and return its rows as stored."""
        base = self.latest()
        if base.holds(batch):
            return self._scan(rows.schema, [base.folders[batch.label]])
        folder = self._write(rows)
        self._commit(
            base,
            rows.schema,
            self._pack(base, batch.stream) | {batch.label: folder},
            batch,
        )
        return self._scan(rows.schema, [folder])

    def _pack(self, base: Commit, stream: str) -> dict[str, str]:
        uncompacted = {
            label: folder
            for label, folder in base.folders.items()
            if label.startswith(f"{stream}#")
        }
        if len(uncompacted) < self.max_batches:
            return base.folders
        retained = {
            label: folder
            for label, folder in base.folders.items()
            if label not in uncompacted
        }
        return retained | {
            f"packed-{base.number}": self._write(
                self._scan(self._schema(base), uncompacted.values())
            )
        }


def month_partition_expr(day: str) -> str:
    """Return SQL that partitions a :class:`KeyedTable` by the month of ``day``, a non-null date column in its key."""
    return f"12L * year({day}) + month({day})"


class KeyedTable(StoredTable):
    """A copy-on-write table with one row per key that supports inserts, updates and deletes.

    A change reads and rewrites only the affected partitions. In large partitions, only rows that
    may match a changed key are shuffled; the rest are copied to new files without a shuffle.
    Reads are plain scans.

    Args:
        key: The columns that identify a row. Key comparison is null-safe.
        part_by: SQL expression over the key that gives a row's partition number; fixed by the first commit.
            By default, the first key column is hashed into as many partitions as there are shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        part_by: str | None = None,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self._part_by = part_by

    def create(self, rows: DataFrame, sized_by: DataFrame | None = None) -> None:
        """Create the table from its initial rows. Does nothing if it exists, so jobs can safely be rerun.

        ``sized_by`` is a DataFrame that is cheap to count and has about as many rows. If given, tasks are
        sized by row count rather than compressed bytes, which are a poor estimate of memory use.
        """
        if not self.exists():
            self._create(rows, row_count=0 if sized_by is None else sized_by.count())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits don't affect the returned DataFrame."""
        commit = self.latest()
        return self._live_rows(commit, commit.folders)

    def matching(self, keys_df: DataFrame, sift: bool = False) -> DataFrame:
        """Semi-join the table to ``keys_df``, which must be materialized, distinct, and determine the partition.

        With ``sift``, a Bloom filter is applied before the join, which helps when most rows don't match.
        """
        commit = self.latest()
        rows = self._live_rows(commit, self._parts_of(keys_df, commit))
        return (BloomFilter(keys_df).candidates(rows) if sift else rows).join(
            keys_df, keys_df.columns, "left_semi"
        )

    def merge(self, changes: DataFrame, batch: MicroBatch | None = None) -> None:
        """Apply a change set (see :mod:`aftercare.operators.changes`), creating the table if needed.

        Without ``DELETED``, all rows are upserts. Without ``SEQUENCE``, there must be one row per
        key. With it, a change applies only if its sequence exceeds all those seen for its key, and
        deletes are retained as tombstones so that older, late-arriving changes are ignored.
        """
        order = (
            [F.desc(SEQUENCE), F.asc(_IS_NEW_COLUMN)]
            if SEQUENCE in changes.columns
            else [F.desc(_IS_NEW_COLUMN)]
        )

        def deduplicate(rows: DataFrame, key: Sequence[str]) -> DataFrame:
            return first_per_group(rows, key, order)

        def resolve_changes(rows: DataFrame, key: Sequence[str]) -> DataFrame:
            return (
                deduplicate(rows, key)
                .filter(f"{DELETED} IS NOT TRUE OR {SEQUENCE} IS NOT NULL")
                .drop(_IS_NEW_COLUMN)
            )

        self._change(
            deduplicate(changes.withColumn(_IS_NEW_COLUMN, F.lit(True)), self.key),
            resolve_changes,
            batch,
        )

    def fold(
        self, rows: DataFrame, reducer: Reducer, batch: MicroBatch | None = None
    ) -> None:
        """Combine new and existing rows into one row per key with ``reducer``, creating the table if needed."""
        self._change(reducer(rows, self.key), reducer, batch)

    def _create(
        self, rows: DataFrame, batch: MicroBatch | None = None, row_count: int = 0
    ) -> None:
        base = Commit(
            part_by=self._part_by
            or f"pmod(xxhash64({self.key[0]}), {shuffle_partitions(rows)})"
        )
        partitioned_df = rows.drop(_IS_NEW_COLUMN).withColumn(
            _PARTITION_COLUMN, F.expr(base.part_by)
        )
        if row_count <= TASK_ROWS or self._part_by:
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        else:
            num_partitions = shuffle_partitions(rows)
            num_splits = -(-task_count(rows, row_count) // num_partitions)
            task_id = F.col(_PARTITION_COLUMN) * num_splits + F.pmod(
                F.hash(self.key[0]), F.lit(num_splits)
            )
            partitioned_df = partitioned_df.repartitionById(
                num_partitions * num_splits, task_id.cast("int")
            )
        self._commit(
            base,
            rows.drop(SEQUENCE, DELETED, _IS_NEW_COLUMN).schema,
            self._write_parts(partitioned_df, _PARTITION_COLUMN),
            batch,
        )

    def _change(
        self, rows: DataFrame, reducer: Reducer, batch: MicroBatch | None
    ) -> None:
        base = self.latest()
        if base.holds(batch):
            return
        if base.number == 0:
            self._create(rows, batch)
            return
        staging_path = new_scratch_path(self.spark, "work")
        rows = write_table(rows, staging_path)
        affected = self._parts_of(rows, base)
        rewritten = {}
        if affected:
            rewritten = self._write_parts(
                self._rewrite(base, affected, rows, staging_path, reducer),
                _PARTITION_COLUMN,
                affected,
            )
        self._commit(base, self._schema(base), base.folders | rewritten, batch)

    def _rewrite(
        self,
        base: Commit,
        partitions: Sequence[str],
        new_df: DataFrame,
        staging_path: str,
        reducer: Reducer,
    ) -> DataFrame:
        """Return all rows of ``partitions`` after merging in ``new_df``, which is stored at ``staging_path``."""
        stored_df, partition_expr = self._stored_rows(base, partitions), F.expr(
            base.part_by
        )
        stored_count = stored_df.count()
        if stored_count <= TASK_ROWS:
            return self._reduce_together(stored_df, new_df, partition_expr, reducer)

        # Copying adds files with every change. Once there are too many, compact them with a full shuffle.
        needs_compaction = len(stored_df.inputFiles()) > _MAX_FILES_PER_TASK * (
            len(partitions) + stored_count // TASK_ROWS
        )
        new_count = new_df.count()
        settings = {
            "spark.sql.shuffle.partitions": str(
                task_count(
                    stored_df,
                    new_count + (stored_count if needs_compaction else new_count),
                )
            ),
            # With one open writer per partition, a task doesn't need to sort the rows it copies.
            "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES),
        }
        session = clone_session(self.spark, settings)
        stored_df = KeyedTable(session, self.path, self.key)._stored_rows(
            base, partitions
        )
        new_df = session.read.schema(new_df.schema).parquet(staging_path)
        if needs_compaction:
            return self._reduce_together(stored_df, new_df, partition_expr, reducer)
        bloom = BloomFilter(
            new_df.select(
                *[
                    F.col(name).cast(stored_df.schema[name].dataType)
                    for name in self.key
                ]
            )
        )
        merged_df = self._reduce_together(
            bloom.candidates(stored_df),
            new_df,
            partition_expr,
            reducer,
            sized_by=new_df,
        )
        return merged_df.unionByName(
            bloom.others(stored_df).withColumn(_PARTITION_COLUMN, partition_expr),
            allowMissingColumns=True,
        )

    def _reduce_together(
        self,
        stored_df: DataFrame,
        new_df: DataFrame,
        partition_expr: Column,
        reducer: Reducer,
        sized_by: DataFrame | None = None,
    ) -> DataFrame:
        union_df = stored_df.unionByName(new_df, allowMissingColumns=True)
        # Salt skewed partitions so that each is written by several tasks.
        skewed_buckets = find_skewed_buckets(
            union_df if sized_by is None else sized_by, partition_expr
        )
        salt = F.pmod(F.hash(*self.key), split_count(skewed_buckets, partition_expr))
        salted_df = union_df.withColumns(
            {_PARTITION_COLUMN: partition_expr, _SPLIT_COLUMN: salt}
        ).repartition(_PARTITION_COLUMN, _SPLIT_COLUMN)
        return reducer(salted_df, [*self.key, _PARTITION_COLUMN, _SPLIT_COLUMN]).drop(
            _SPLIT_COLUMN
        )

    def _parts_of(self, rows: DataFrame, commit: Commit) -> list[str]:
        return [
            str(partition)
            for (partition,) in rows.selectExpr(commit.part_by).distinct().collect()
        ]

    def _stored_rows(self, commit: Commit, partitions: Iterable[str]) -> DataFrame:
        schema = self._schema(commit).add(SEQUENCE, "long").add(DELETED, "boolean")
        return self._scan(
            schema, [commit.folders.get(partition, "") for partition in partitions]
        )

    def _live_rows(self, commit: Commit, partitions: Iterable[str]) -> DataFrame:
        return (
            self._stored_rows(commit, partitions)
            .filter(f"{DELETED} IS NOT TRUE")
            .drop(SEQUENCE, DELETED)
        )


class StagedPartitions(NamedTuple):
    """Partitions that have been written but not yet committed."""

    schema: StructType
    folders: dict[str, str]


class PartitionedTable(StoredTable):
    """A table partitioned by a date or integer column and updated by replacing whole partitions."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        super().__init__(spark, path)
        self.column = column

    def partitions(self) -> dict[str, str]:
        """Map each committed partition value, as a string, to its folder. Empty partitions map to ''."""
        return self.latest().folders

    def write(self, rows: DataFrame, values: Iterable[object] = ()) -> StagedPartitions:
        """Stage partitions without committing them. Any ``values`` without rows become empty partitions."""
        return StagedPartitions(
            rows.schema, self._write_parts(rows, self.column, values)
        )

    def commit(self, staged: StagedPartitions) -> None:
        """Atomically replace partitions with their staged versions, leaving all others unchanged."""
        base = self.latest()
        self._commit(base, staged.schema, base.folders | staged.folders)
