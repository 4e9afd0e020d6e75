"""Change feeds of late-arriving rows, corrections and voids for the claims and coverage tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aftercare.functions.flags import any_of, is_yes, yes_no
from aftercare.operators.changes import DELETED, SEQUENCE, apply_changes
from aftercare.operators.skew import task_count
from aftercare.parallel import parallel_map
from aftercare.plans.measure.stays import mask_unused_claim_fields
from aftercare.schemas import CLAIMS, COVERAGE, MEASURE_INPUT_COLUMNS
from aftercare.sources.stored import KeyedTable
from aftercare.sources.tables import Tables, with_tables
from aftercare.sources.workspace import materialize

UPSERT = "upsert"
VOID = "void"


@dataclass(frozen=True)
class ChangeFeed:
    """A change feed where the valid change with the highest ``change_id`` per key wins, regardless of arrival order.

    Attributes:
        key: The table's primary key columns.
        columns: All columns of the table. An upsert provides a value for each.
        plain_flags: Flag columns that are normalized to ``Y`` or ``N``.
    """

    key: tuple[str, ...]
    columns: tuple[str, ...]
    plain_flags: tuple[str, ...] = ()

    def is_valid(self) -> Column:
        """Return a predicate that is true for an upsert or void with no null key columns. It is never null."""
        return F.coalesce("change_type", F.lit("")).isin(UPSERT, VOID) & ~any_of(
            map(F.isnull, self.key)
        )

    def change_set(self, changes: DataFrame) -> DataFrame:
        """Convert the valid changes to a change set."""
        value_cols = [
            yes_no(is_yes(name)).alias(name) if name in self.plain_flags else name
            for name in self.columns
        ]
        return changes.filter(self.is_valid()).select(
            *value_cols,
            F.col("change_id").alias(SEQUENCE),
            (F.col("change_type") == VOID).alias(DELETED)
        )

    def apply(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        """Apply the changes to ``df`` without persisting the result."""
        return apply_changes(df, self.change_set(changes), self.key)

    def open_table(
        self,
        spark: SparkSession,
        path: str,
        initial_df: DataFrame,
        source_df: DataFrame | None = None,
    ) -> KeyedTable:
        """Open this feed's target table, creating it from ``initial_df`` if it does not exist.

        If ``initial_df`` is derived, pass its source table as ``source_df`` to size the table by that row count instead.
        """
        table = KeyedTable(spark, path, self.key)
        table.create(
            initial_df, sized_by=initial_df if source_df is None else source_df
        )
        return table

    def merge(
        self, table: KeyedTable, changes: DataFrame, quarantine_path: str
    ) -> None:
        """Merge valid changes and quarantine invalid ones. Both writes are idempotent."""
        invalid_changes = changes.filter(~self.is_valid()).withColumn(
            SEQUENCE, F.col("change_id")
        )
        changes_by_table = {
            table: self.change_set(changes),
            KeyedTable(table.spark, quarantine_path, ["change_id"]): invalid_changes,
        }
        parallel_map(
            table.spark,
            lambda target: target.merge(changes_by_table[target]),
            changes_by_table,
        )


CLAIM_FEED = ChangeFeed(("line_id",), tuple(CLAIMS))
COVERAGE_FEED = ChangeFeed(
    ("member_id", "elig_month"), tuple(COVERAGE), plain_flags=("cover_medical",)
)


def consolidate_coverage(coverage: DataFrame) -> DataFrame:
    """Deduplicate coverage to one row per member and date, marked as covered if any of its source rows is."""
    key = list(COVERAGE_FEED.key)
    covered_flag = yes_no(F.bool_or(is_yes("cover_medical")))
    # Keys rarely repeat, so map-side aggregation would hold a whole input split in memory for little benefit.
    repartitioned = coverage.dropna(subset=key).repartition(
        task_count(coverage, coverage.count()), *key
    )
    return repartitioned.groupBy(key).agg(covered_flag.alias("cover_medical"))


def with_corrected_claims(tables: Tables, *extra_cols: str) -> Tables:
    """Return the tables with ``claim_changes`` applied to the ``claims`` fields that the measure reads.

    The measure scans claims several times, so the corrected claims are materialized once.
    """
    measure_claims = mask_unused_claim_fields(
        tables["claims"].select(*MEASURE_INPUT_COLUMNS["claims"], *extra_cols)
    )
    return with_tables(
        tables,
        claims=materialize(CLAIM_FEED.apply(measure_claims, tables["claim_changes"])),
    )
