"""Graph algorithms as iterative joins. Nodes use ``node``; edges use ``source`` and ``target``.

Every loop truncates its lineage by writing to the shared scratch directory, so query plans stay
small and losing an executor costs at most one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shoptrail.operators.relaxation import iterate_solutions
from shoptrail.operators.skew import look_up
from shoptrail.sources.scratch import checkpoint, materialize

_SEARCH_STEPS = 5


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each node's PageRank ``score``, its stationary probability in a random walk.

    With probability ``damping``, the walk follows an edge in proportion to its ``weight``.
    Otherwise, or at a dangling node, it teleports to a random node. The scores solve
    ``x = 1 + Ax``, normalized to sum to 1. Once no residual exceeds ``e``, every value is within a
    fraction ``e`` of its limit, which is used to bound each score's relative error by ``tolerance``.
    """
    out_weights = materialize(
        edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    )
    transitions = look_up(edges, out_weights, "source", ["target"]).selectExpr(
        "source", "target", f"{damping}D * weight / leaving AS factor"
    )
    for state in iterate_solutions(transitions, nodes.selectExpr("node", "1 AS x")):
        total, max_residual = state.selectExpr(
            "sum(x)", "nvl(max(abs(x_0)), 0)"
        ).first()
        if max_residual <= tolerance / (2 + tolerance):
            return state.select("node", (col("x") / (total or 1.0)).alias("score"))


def breadth_first_search(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return the nodes reachable from ``start_nodes``, with their ``depth`` in hops.

    ``via`` is the node's lowest-id predecessor at the previous depth.
    """
    nodes = (
        edges.selectExpr("explode(array(source, target)) AS node")
        .union(start_nodes)
        .distinct()
    )
    edges_with_self_loops = materialize(
        edges.selectExpr("source", "target", "1 AS length").union(
            nodes.selectExpr("node", "node", "0")
        )
    )
    visited = start_nodes.selectExpr("node", "0 AS depth")
    searched_depth = 0
    max_depth = 0
    while max_depth == searched_depth:
        for _ in range(_SEARCH_STEPS):
            visited = (
                edges_with_self_loops.join(
                    visited.withColumnRenamed("node", "source"), "source"
                )
                .groupBy(col("target").alias("node"))
                .agg(expr("min(depth + length) AS depth"))
            )
        visited = checkpoint(visited)
        searched_depth += _SEARCH_STEPS
        max_depth = visited.agg(F.max("depth")).first()[0]
    return (
        edges_with_self_loops.join(
            visited.withColumnRenamed("node", "source"), "source"
        )
        .groupBy(col("target").alias("node"))
        .agg(
            expr(
                "min(struct(depth + length AS depth, length = 0 AS stays, source)) AS best"
            )
        )
        .selectExpr("node", "best.depth", "if(best.stays, NULL, best.source) AS via")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in ``edges`` with its ``component``, identified by a representative node.

    Each iteration relabels every node with the minimum of itself and its neighbours, then drops
    the resulting self-loops. Iterations alternate between id order, which contracts a star in one
    step, and hash order, which shrinks any graph by a constant factor on average. Even a long
    chain therefore needs only a logarithmic number of iterations. Every join distributes hubs and
    giant components across many tasks.
    """
    label_history = []
    for iteration in count():
        label_sql = (
            f"min_by(near, xxhash64({iteration}, near))"
            if iteration % 2
            else "min(near)"
        )
        neighbours_sql = (
            "stack(4, source, source, source, target, target, source, target, target)"
        )
        labels = materialize(
            edges.selectExpr(f"{neighbours_sql} AS (node, near)")
            .groupBy("node")
            .agg(expr(label_sql).alias("component"))
        )
        label_history.append(labels)
        with_source_labels = look_up(
            edges, labels.toDF("source", "a"), "source", ["target"]
        )
        edges = materialize(
            look_up(
                with_source_labels, labels.toDF("target", "b"), "target", ["source"]
            )
            .filter("a != b")
            .selectExpr("least(a, b) AS source", "greatest(a, b) AS target")
            .distinct()
        )
        if edges.isEmpty():
            break
    components = label_history.pop()
    for labels in reversed(label_history):
        resolved_labels = components.toDF("component", "later")
        components = look_up(
            labels, resolved_labels, "component", ["node"], "left"
        ).selectExpr("node", "coalesce(later, component) AS component")
    return components
