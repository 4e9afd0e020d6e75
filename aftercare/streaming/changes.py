"""Streaming jobs for claim and coverage change feeds, which contain out-of-order and duplicate events."""

from pyspark.sql import DataFrame, SparkSession

from aftercare.operators.changes import compute_changes
from aftercare.plans.upkeep.feeds import CLAIM_FEED, COVERAGE_FEED, consolidate_coverage
from aftercare.plans.utilization.enrollment import build_coverage_spans
from aftercare.sources.stored import MicroBatch, KeyedTable
from aftercare.sources.workspace import materialize
from aftercare.streaming.job import StreamJob


class CurrentClaims(StreamJob):
    """Merges a stream of claim changes into a stored copy of ``claims``."""

    def __init__(self, spark: SparkSession, folder: str, claims: DataFrame):
        super().__init__(spark, folder)
        self.claims = CLAIM_FEED.open_table(spark, f"{folder}/claims", claims)

    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.claims.merge(CLAIM_FEED.change_set(batch_df), batch)

    def result(self) -> DataFrame:
        return self.claims.read()


class CurrentSpans(StreamJob):
    """Merges a stream of coverage changes and recomputes enrollment spans for the affected members."""

    def __init__(self, spark: SparkSession, folder: str, coverage: DataFrame):
        super().__init__(spark, folder)
        self.coverage = COVERAGE_FEED.open_table(
            spark, f"{folder}/coverage", consolidate_coverage(coverage), coverage
        )
        self.spans = KeyedTable(spark, f"{folder}/spans", ["member_id", "span_start"])
        self.spans.create(build_coverage_spans(self.coverage.read()))

    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        changes = COVERAGE_FEED.change_set(batch_df)
        self.coverage.merge(changes, batch)
        affected_ids = materialize(changes.select("member_id").distinct())
        before = self.spans.matching(affected_ids)
        after = build_coverage_spans(self.coverage.matching(affected_ids, sift=True))
        self.spans.merge(compute_changes(before, after, self.spans.key), batch)

    def result(self) -> DataFrame:
        return self.spans.read()
