"""Graph analysis of stays: readmission chains and connected components (courses of care)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.functions.claims import SNF, is_stay_type
from aftercare.operators.components import connected_components
from aftercare.operators.walks import follow_links
from aftercare.plans.measure.attribution import with_transfer_days
from aftercare.plans.measure.index import is_index_stay
from aftercare.settings import STANDARD_SETTINGS, MeasureSettings
from aftercare.sources.workspace import materialize


def _select_case_representatives(stays: DataFrame) -> DataFrame:
    """Select the stay with the lowest ID in each case to represent the case in all links."""
    return stays.groupBy("member_id", "case_id").agg(F.min("line_id").alias("leader"))


def _select_readmission_links(stays: DataFrame) -> DataFrame:
    return stays.filter("readmitted").selectExpr(
        "member_id", "readmit_case_id AS case_id", "line_id"
    )


def resolve_readmission_chains(stays: DataFrame) -> DataFrame:
    """Return the chain's last stay, hop count and cycle flag for each stay whose readmission link resolves."""
    links = _select_readmission_links(stays).join(
        _select_case_representatives(stays), ["member_id", "case_id"]
    )
    links = materialize(
        links.selectExpr("line_id AS node", "leader AS successor", "member_id")
    )
    return (
        follow_links(links.select("node", "successor"))
        .join(links, "node")
        .selectExpr(
            "node AS line_id",
            "member_id",
            "last AS last_line_id",
            "int(hops) AS hops",
            "circular",
        )
    )


def _build_stay_edges(stays: DataFrame, settings: MeasureSettings) -> DataFrame:
    """Build edges between stays related by a shared case, readmission link or transfer.

    All stays in a case or on a transfer day connect to one representative rather than to each
    other, which keeps the edge count linear in the number of stays.
    """
    case_stays = stays.select("member_id", "case_id", "line_id").union(
        _select_readmission_links(stays)
    )
    case_links = case_stays.join(
        _select_case_representatives(stays), ["member_id", "case_id"]
    )

    transfer_key = ["member_id", "transfer_day"]
    outbound = with_transfer_days(stays.filter(is_index_stay()), settings).selectExpr(
        *transfer_key, "line_id", "true AS sends"
    )
    endpoints = outbound.union(
        stays.filter(is_stay_type(SNF)).selectExpr(
            "member_id", "admit_date", "line_id", "false"
        )
    )
    transfers = (
        endpoints.groupBy(transfer_key)
        .agg(
            F.min("line_id").alias("leader"),
            F.expr("bool_or(sends) AND NOT bool_and(sends) AS has_both_ends"),
        )
        .filter("has_both_ends")
    )
    edge_columns = ("member_id", "line_id AS a", "leader AS b")
    return case_links.selectExpr(*edge_columns).union(
        endpoints.join(transfers, transfer_key).selectExpr(*edge_columns)
    )


def group_connected_stays(
    stays: DataFrame, settings: MeasureSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Label each stay with the lowest line ID and the size of its connected component."""
    stays = materialize(stays)
    components = connected_components(
        _build_stay_edges(stays, settings), "member_id"
    ).withColumnRenamed("node", "line_id")
    groups = components.groupBy("component").agg(
        F.min("line_id").alias("group_id"), F.count("*").alias("group_stays")
    )
    return stays.join(
        components.join(groups, "component"), "line_id", "left"
    ).selectExpr(
        "line_id",
        "coalesce(group_id, line_id) AS group_id",
        "coalesce(group_stays, 1) AS group_stays",
    )
