"""Change data capture (CDC) operators for tables with one row per key.

A change set has the table's columns plus a ``DELETED`` flag. Change sets from a CDC feed also have
a ``SEQUENCE`` column, which orders each key's changes regardless of arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.operators.joins import null_safe_join
from aftercare.operators.ranking import first_per_group

DELETED = "_deleted"
SEQUENCE = "_sequence"


def get_latest_changes(changes_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the change with the highest ``SEQUENCE`` for each key."""
    return first_per_group(changes_df, key_cols, [F.desc(SEQUENCE)])


def apply_changes(
    target_df: DataFrame, changes_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Apply a CDC feed's upserts and deletes to the target. The feed's key columns must not contain nulls."""
    unchanged_df = target_df.join(
        changes_df.select(*key_cols).distinct(), list(key_cols), "left_anti"
    )
    upserts_df = get_latest_changes(changes_df, key_cols).filter(
        f"{DELETED} IS NOT TRUE"
    )
    return unchanged_df.select(*target_df.columns).union(
        upserts_df.select(*target_df.columns)
    )


def compute_changes(
    before_df: DataFrame, after_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the minimal change set that transforms ``before_df`` into ``after_df``."""
    value_struct = F.struct(
        *[name for name in after_df.columns if name not in key_cols]
    )
    old_df = before_df.select(*key_cols, value_struct.alias("_old"))
    new_df = after_df.select(*key_cols, value_struct.alias("_new"))
    return (
        null_safe_join(old_df, new_df, key_cols, "full")
        .filter("_old IS DISTINCT FROM _new")
        .select(*key_cols, "_new.*", F.isnull("_new").alias(DELETED))
    )
