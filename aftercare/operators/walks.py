"""Traversal of successor links by pointer doubling.

Each iteration joins every active walk to the walk that starts at its current node, doubling its
length. A chain of ``n`` links takes about ``log2(n)`` iterations, and no task holds a whole chain.
"""

from functools import reduce

from pyspark.sql import DataFrame

from aftercare.sources.workspace import materialize


def follow_links(links: DataFrame) -> DataFrame:
    """Follow links from each node until there is no successor, or the successor was already visited.

    Args:
        links: Non-null ``node`` and ``successor``, with at most one row per node. It is scanned
            several times, so it should be materialized.

    Returns:
        One row per link: ``node``, the ``last`` node of its walk, the number of ``hops`` to it,
        and whether the walk ended in a cycle (``circular``).
    """
    finished, cyclic = _traverse(links)
    acyclic = finished.selectExpr("node", "at AS last", "hops", "false AS circular")
    return (
        acyclic
        if cyclic is None
        else acyclic.unionByName(_resolve_cycles(links, cyclic))
    )


def _traverse(links: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the walks that terminate, and those that enter a cycle (``None`` if there are none).

    A walk has a start ``node``, a current node (``at``), a count of ``hops`` and the ``lowest`` node
    it has passed through. The current nodes of the cyclic walks are exactly the nodes of all cycles,
    and walks that start on a cycle have traversed all of it.
    """
    active = links.selectExpr(
        "node",
        "successor AS at",
        "1L AS hops",
        "node AS lowest",
        "false AS done",
        "true AS changed",
    )
    finished: list[DataFrame] = []
    while True:
        continuations = reduce(DataFrame.union, finished, active).selectExpr(
            "node AS at", "struct(*) AS onward"
        )
        walks = materialize(
            active.join(continuations, "at", "left").selectExpr(
                "node",
                "coalesce(onward.at, at) AS at",
                "hops + coalesce(onward.hops, 0) AS hops",
                "least(lowest, onward.lowest) AS lowest",
                "onward.done IS NOT FALSE AS done",
                "onward.done IS NOT FALSE OR onward.lowest < lowest AS changed",
            )
        )
        active_count, changed_count = walks.selectExpr(
            "count_if(NOT done)", "count_if(changed)"
        ).first()
        finished.append(walks.filter("done"))
        previous, active = active, walks.filter("NOT done")
        if active_count == 0:
            return reduce(DataFrame.union, finished), None
        # If any active walk could terminate, one closer to its terminal node would have finished in this iteration.
        if (
            changed_count == 0
            and previous.select("at").subtract(active.select("at")).isEmpty()
        ):
            return reduce(DataFrame.union, finished), active


def _resolve_cycles(links: DataFrame, cyclic: DataFrame) -> DataFrame:
    """End each cyclic walk at the last node before it would revisit its entry point into the cycle."""
    cyclic = cyclic.join(links, "node")
    cycle_nodes = cyclic.selectExpr("at AS node").distinct()
    on_cycle = cyclic.join(cycle_nodes, "node", "left_semi")
    with_cycle_length = on_cycle.join(on_cycle.groupBy("lowest").count(), "lowest")
    cycle_paths = materialize(
        with_cycle_length.selectExpr(
            "successor AS at", "node AS last", "count - 1 AS lap"
        )
    )

    paths_to_cycle, _ = _traverse(
        materialize(
            cyclic.join(cycle_nodes, "node", "left_anti").select("node", "successor")
        )
    )
    entry_points = paths_to_cycle.select("node", "at", "hops").unionByName(
        cycle_paths.selectExpr("at AS node", "at", "0L AS hops")
    )
    return entry_points.join(cycle_paths, "at").selectExpr(
        "node", "last", "hops + lap AS hops", "true AS circular"
    )
