"""Version history of claim lines, for auditing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.functions.flags import matching_labels
from aftercare.operators.sequence import number_rows
from aftercare.plans.upkeep.feeds import CLAIM_FEED, UPSERT, VOID
from aftercare.schemas import CLAIM_CONTENT_COLUMNS
from aftercare.sources.workspace import checkpoint


def build_line_versions(claims: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per claim line version, with its changed columns and the change that supersedes it.

    Most lines never change, so they bypass the sort and only their IDs are read.
    """
    valid_changes = changes.filter(CLAIM_FEED.is_valid()).select(
        "line_id", "change_id", "change_type", *CLAIM_CONTENT_COLUMNS
    )
    changed_ids = valid_changes.select("line_id").distinct()
    originals = claims.selectExpr(
        "line_id",
        "bigint(NULL) AS change_id",
        "'original' AS change_type",
        *CLAIM_CONTENT_COLUMNS,
    )

    versions = checkpoint(
        originals.join(changed_ids, "line_id", "left_semi").unionByName(
            valid_changes.distinct()
        )
    )
    changed_columns = matching_labels(
        {
            name: F.expr(f"{name} IS DISTINCT FROM previous.{name}")
            for name in CLAIM_CONTENT_COLUMNS
        }
    )
    is_correction = (F.col("change_type") == UPSERT) & (
        F.col("previous.change_type") != VOID
    )
    empty_array = F.array().cast("array<string>")
    changed = number_rows(
        versions,
        ["line_id"],
        ["change_id"],
        carry=["change_type", *CLAIM_CONTENT_COLUMNS],
    ).select(
        "line_id",
        F.col("position").cast("int").alias("version"),
        "change_id",
        "change_type",
        F.col("next.change_id").alias("superseded_by"),
        F.when(is_correction, changed_columns)
        .otherwise(empty_array)
        .alias("changed_columns"),
    )
    unchanged = originals.join(changed_ids, "line_id", "left_anti").select(
        "line_id",
        F.lit(1).alias("version"),
        "change_type",
        empty_array.alias("changed_columns"),
    )
    return changed.unionByName(unchanged, allowMissingColumns=True)
