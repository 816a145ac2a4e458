"""Resolve chains of links to their terminal nodes by pointer doubling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.lookup import lookup
from starload.sources.scratch import materialize


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow links from ``node`` (unique) to ``next`` and add each chain's terminal node.

    ``end`` is the first id with no outgoing link, and ``hops`` is the distance to it. Both are null
    for a chain that leads into a cycle.

    Each iteration doubles the distance covered by unresolved nodes, so a chain of n links takes
    log n iterations. A terminating chain has a node at every shorter distance from its end, so when
    an iteration resolves no nodes, only chains with cycles remain.
    """
    initial = links.selectExpr("node", "next", "next AS end", "1L AS hops")
    non_terminal = links.selectExpr("node AS end", "false AS finished")
    frontier = lookup(initial, non_terminal, ["end"]).fillna({"finished": True})

    resolved: list[DataFrame] = []
    while True:
        frontier = materialize(frontier)
        n_done, n_left = frontier.agg(
            F.count_if("finished"), F.count_if(~F.col("finished"))
        ).first()
        paths = reduce(DataFrame.union, resolved, frontier)
        if not n_done or not n_left:
            break
        resolved.append(frontier.where("finished"))
        pointers = paths.selectExpr(
            "node AS end", "end AS further", "hops AS more", "finished"
        )
        unresolved = frontier.where("NOT finished").drop("finished")
        frontier = lookup(unresolved, pointers, ["end"]).selectExpr(
            "node", "next", "further AS end", "hops + more AS hops", "finished"
        )

    result_columns = {
        name: F.when(F.col("finished"), F.col(name)) for name in ("end", "hops")
    }
    return paths.withColumns(result_columns).drop("finished")
