"""Detect hospital-to-SNF transfers in a stream of claim lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftercare.functions.claims import stay_type
from aftercare.functions.dates import utc_date
from aftercare.operators.skew import salted_join
from aftercare.plans.measure.attribution import select_snf_lines, with_transfer_days
from aftercare.plans.measure.index import is_index_stay
from aftercare.plans.measure.stays import line_indicators, filter_stay_lines
from aftercare.settings import STANDARD_SETTINGS, MeasureSettings
from aftercare.sources.stored import MicroBatch, KeyedTable, month_partition_expr
from aftercare.sources.workspace import materialize
from aftercare.streaming.job import StreamJob

_TRANSFER_JOIN_KEY = ["member_id", "transfer_day"]
_CASE_KEY = ["member_id", "case_id"]


def _min_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.groupBy(*key).agg(
        *[F.min(name).alias(name) for name in rows.columns if name not in key]
    )


class TransferMatcher(StreamJob):
    """Record each transfer in the micro-batch that completes its claim pair, regardless of arrival order.

    A stream-stream join would keep unbounded state and produce every pair of lines for a hot key. Only
    the lowest ID and earliest receipt date matter, so each batch is pre-aggregated to those per member and
    day before the join. The aggregates are partitioned by month, and a batch reads only the partitions it touches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: MeasureSettings = STANDARD_SETTINGS,
    ):
        super().__init__(spark, folder)
        self.settings = settings
        self.ends = KeyedTable(
            spark,
            f"{folder}/ends",
            [*_TRANSFER_JOIN_KEY, "case_id"],
            month_partition_expr("transfer_day"),
        )
        self.transfers = KeyedTable(spark, f"{folder}/transfers", _CASE_KEY)

    def _ends_of(self, claims_df: DataFrame) -> DataFrame:
        """Return transfer endpoints: hospital discharges (null ``case_id``) and SNF admissions (the SNF's ``case_id``)."""
        derived_cols = {
            "stay_type": stay_type(),
            "transferred": line_indicators()["transferred"],
        }
        discharges_df = (
            filter_stay_lines(claims_df)
            .withColumns(derived_cols)
            .filter(is_index_stay())
        )
        sending_df = with_transfer_days(discharges_df, self.settings).select(
            *_TRANSFER_JOIN_KEY, "line_id", "received_at"
        )
        receiving_df = select_snf_lines(claims_df).selectExpr(
            "member_id", "admit_date AS transfer_day", "case_id", "received_at"
        )
        endpoints_df = sending_df.unionByName(receiving_df, allowMissingColumns=True)
        return endpoints_df.select(
            *_TRANSFER_JOIN_KEY,
            "case_id",
            "line_id",
            utc_date("received_at").alias("received_on"),
        )

    def absorb(self, rows: DataFrame, batch: MicroBatch) -> None:
        new_endpoints_df = self._ends_of(rows)
        self.ends.fold(new_endpoints_df, _min_per_key, batch)
        endpoints_df = self.ends.matching(
            materialize(new_endpoints_df.select(_TRANSFER_JOIN_KEY).distinct())
        )
        sending_df = endpoints_df.filter("case_id IS NULL").selectExpr(
            *_TRANSFER_JOIN_KEY, "line_id AS sending_line_id", "received_on AS sent_on"
        )
        pairs_df = salted_join(
            endpoints_df.filter("case_id IS NOT NULL"),
            sending_df,
            _TRANSFER_JOIN_KEY,
            "inner",
            ["case_id"],
        )
        transfers_df = pairs_df.selectExpr(
            *_CASE_KEY, "sending_line_id", "greatest(sent_on, received_on) AS known_on"
        )
        self.transfers.fold(transfers_df, _min_per_key, batch)

    def result(self) -> DataFrame:
        return self.transfers.read()
