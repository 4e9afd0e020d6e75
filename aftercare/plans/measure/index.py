"""Select index stays (hospital stays that end in an SNF transfer) and link them to their readmissions.

``readmit_case_id`` is set upstream and is not validated: a target is any stay of the same member
with that case id, regardless of dates or type. One case id can match several stays.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftercare.functions.claims import ACUTE, is_stay_type
from aftercare.operators.skew import many_to_many_join
from aftercare.settings import STANDARD_SETTINGS, MeasureSettings

# Stay columns required by this module.
LINK_COLUMNS = (
    "case_id",
    "transferred",
    "readmit_case_id",
    "planned_eligible_yn",
    "planned_yn",
)

INDEX_COLUMNS = ("member_id", "case_id", "admit_date", "discharge_date")
PLANNED_FLAGS = ("planned_eligible_yn", "planned_yn")
TARGET_FLAGS = ("readmit_planned_eligible_yn", "readmit_planned_yn")


def is_index_stay() -> Column:
    """Return true for an acute stay that is flagged as transferred to an SNF."""
    return is_stay_type(ACUTE) & F.col("transferred")


def select_index_stays(
    stays: DataFrame, settings: MeasureSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Select the index stays and add the start and end dates of their risk windows."""
    return stays.filter(is_index_stay()).withColumns(
        {
            "risk_window_start": F.col("discharge_date"),
            "risk_window_end": F.date_add("discharge_date", settings.risk_window_days),
        }
    )


def _as_targets(
    stays: DataFrame, settings: MeasureSettings, *columns: str
) -> DataFrame:
    return stays.selectExpr(
        *settings.member_key,
        *[f"{name} AS readmit_{name}" for name in ("case_id", *columns)],
    )


def link_targets(
    index_stays: DataFrame,
    stays: DataFrame,
    settings: MeasureSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Return one row per index stay and target. Unmatched stays get one row with null target columns."""
    targets = _as_targets(stays, settings, "line_id", *PLANNED_FLAGS)
    return many_to_many_join(
        index_stays,
        targets,
        [*settings.member_key, "readmit_case_id"],
        "left",
        ["line_id"],
    )


def count_links(
    index_stays: DataFrame,
    stays: DataFrame,
    settings: MeasureSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Add ``stay_links``, the number of rows that :func:`link_targets` returns for the index stay."""
    join_keys = [*settings.member_key, "readmit_case_id"]
    target_counts = (
        _as_targets(stays, settings)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("stay_links"))
    )
    return index_stays.join(target_counts, join_keys, "left").fillna(1, ["stay_links"])


def count_target_groups(
    index_stays: DataFrame,
    stays: DataFrame,
    settings: MeasureSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Return one row per index stay and group of targets with the same planned flags.

    The rules only need the number of rows :func:`link_targets` would return, so targets are
    aggregated before the join: ``group_links`` counts this group and ``stay_links`` counts all
    of the stay's groups. Both are null for a stay without a target.
    """
    join_keys = [*settings.member_key, "readmit_case_id"]
    target_groups = (
        _as_targets(stays, settings, *PLANNED_FLAGS)
        .repartition(*join_keys)
        .groupBy(*join_keys, *TARGET_FLAGS)
        .agg(F.count("*").alias("group_links"))
        .withColumn(
            "stay_links", F.sum("group_links").over(Window.partitionBy(*join_keys))
        )
    )
    return index_stays.join(target_groups, join_keys, "left")


def link_target_groups(
    index_stays: DataFrame,
    stays: DataFrame,
    settings: MeasureSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Apply :func:`count_target_groups`, counting a stay without a target as one row, as the rules expect."""
    return count_target_groups(index_stays, stays, settings).fillna(
        1, ["group_links", "stay_links"]
    )
