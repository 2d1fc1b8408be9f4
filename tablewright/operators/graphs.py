"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to shared scratch storage, which truncates lineage and tolerates executor loss.
The loops run until convergence, with no fixed iteration limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tablewright.operators.frames import union_all
from tablewright.operators.joins import lookup_join
from tablewright.workspace import materialize


def resolve_chains(edges_df: DataFrame) -> DataFrame:
    """Resolve ``(source, target)`` edges, one per source, to their terminal nodes by pointer doubling.

    Returns ``(source, target, hops)``, where ``target`` is the first node with no outgoing edge. Both
    ``target`` and ``hops`` are null for a source that is part of a cycle or leads into one.
    """
    unresolved_df = materialize(
        edges_df.selectExpr("source", "target", "1L AS hops", "false AS arrived")
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        next_hop_df = union_all([unresolved_df, *resolved_dfs]).toDF(
            "target", "_target", "_hops", "_arrived"
        )
        step_df = materialize(
            lookup_join(unresolved_df, next_hop_df, "target").selectExpr(
                "source",
                "coalesce(_target, target) AS target",
                "hops + coalesce(_hops, 0) AS hops",
                "coalesce(_arrived, true) AS arrived",
            )
        )
        resolved_dfs.append(step_df.filter("arrived"))
        unresolved_df = step_df.filter("NOT arrived")
        # An acyclic chain resolves at least one node per iteration. If none was resolved, only cycles remain.
        if not step_df.agg(expr("bool_or(arrived) AND NOT bool_and(arrived)")).first()[
            0
        ]:
            cyclic_df = unresolved_df.withColumns(
                {"target": lit(None), "hops": lit(None)}
            )
            return union_all([*resolved_dfs, cyclic_df]).drop("arrived")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = edges_df.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("_smallest")
    )
    return lookup_join(edges_df, min_neighbour_df, "low").selectExpr(
        "high", "coalesce(_smallest, low) AS low"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low").alias("_smallest"))
    joined_df = lookup_join(edges_df, min_neighbour_df, "high")
    return joined_df.selectExpr(
        "IF(low = _smallest, high, low) AS high", "_smallest AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "inline(array(struct(high AS node, 1 AS up), struct(low AS node, 0 AS up)))"
    )
    node_status_df = endpoints_df.groupBy("node").agg(
        expr("max(up) = 1 AND count(*) > 1 AS unsettled")
    )
    return node_status_df.filter("unsettled").isEmpty()


def connected_components(links_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column undirected edge list, where ``root`` is the component's smallest node.

    Root nodes have no row of their own. Implements the alternating algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), using aggregations and joins instead of adjacency lists.
    """
    oriented_df = (
        links_df.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    edges_df = materialize(oriented_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df.toDF("node", "root")
