"""Graph analyses of product transitions, page transitions and accounts that share a session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from shoptrail.operators import graphs, paths
from shoptrail.operators.absorption import success_chances
from shoptrail.operators.actions import drop_nulls
from shoptrail.operators.cooccurrence import get_session_items
from shoptrail.operators.ordering import (
    with_time_slice,
    with_neighbours,
    with_running_aggregates,
)
from shoptrail.operators.products import build_click_sequences
from shoptrail.operators.skew import look_up
from shoptrail.sources.scratch import materialize, self_contained
from shoptrail.sources.tables import create_local_dataframe


@self_contained
def product_rank(actions: DataFrame) -> DataFrame:
    """Compute each clicked product's PageRank over transitions between consecutive clicks."""
    # Keep rows with a null target so that products with no outgoing edges still become nodes.
    edges = materialize(
        build_click_sequences(actions)
        .groupBy(
            expr("product_id AS source"), expr("nullif(next_1, product_id) AS target")
        )
        .agg(count("*").alias("weight"))
    )
    nodes = materialize(
        drop_nulls(
            edges.selectExpr("stack(2, source, 0L, target, weight) AS (node, weight)"),
            "node",
        )
        .groupBy("node")
        .agg(F.sum("weight").alias("in_weight"))
    )
    scores = graphs.page_rank(nodes, drop_nulls(edges, "target"))
    return nodes.join(scores, "node").withColumnRenamed("node", "product_id")


def compute_page_depth(actions: DataFrame) -> DataFrame:
    """Compute each page's distance, in observed transitions, from the most common entry page."""
    offsets = {"source": ("page_id", -1)}
    edges = materialize(
        with_neighbours(
            paths.get_sliced_views(actions), ["session_id"], paths.PATH_ORDER, offsets
        )
        .groupBy("source", col("page_id").alias("target"))
        .count()
    )
    entry_pages = (
        edges.filter("source IS NULL").orderBy(desc("count"), "target").select("target")
    )
    top_entry = entry_pages.take(1)
    start_nodes = create_local_dataframe(actions.sparkSession, top_entry, "node bigint")
    depths = graphs.breadth_first_search(edges.filter("source != target"), start_nodes)
    return (
        edges.selectExpr("target AS node")
        .distinct()
        .join(depths, "node", "left")
        .select(
            col("node").alias("page_id"),
            lit(top_entry[0].target if top_entry else None)
            .cast("bigint")
            .alias("entry_page"),
            "depth",
            col("via").alias("via_page"),
        )
    )


def get_journey_transitions(actions: DataFrame) -> DataFrame:
    """Count page transitions up to each session's first payment, which is marked as success."""
    events = drop_nulls(actions, "session_id", "ts").selectExpr(
        "session_id",
        *paths.PATH_ORDER,
        "1L AS views",
        "nvl2(pay_category_ids, 1L, 0L) AS payments"
    )
    sliced = with_time_slice(events, ["views", "payments"])
    forward_aggs = {"paid": ("sum", "payments")}
    backward_aggs = {"will_pay": ("sum", "payments")}
    journeys = with_running_aggregates(
        sliced, ["session_id"], ["ts"], forward_aggs, backward_aggs
    ).filter("paid = 0")
    return (
        paths.moves(drop_nulls(journeys, "page_id"))
        .groupBy(
            expr("from_page AS source"),
            expr("to_page AS target"),
            expr("to_page IS NULL AND will_pay > 0 AS success"),
        )
        .agg(F.sum("moves").alias("weight"))
    )


def compute_page_value(actions: DataFrame) -> DataFrame:
    """Compute each page's payment probability from a Markov chain of observed transitions."""
    probabilities = success_chances(materialize(get_journey_transitions(actions)))
    return probabilities.toDF("page_id", "move_count", "pay_probability")


@self_contained
def account_groups(actions: DataFrame) -> DataFrame:
    """Group users connected by shared sessions, using the minimum user id as the group id.

    Users are linked only to their session's minimum user id, which connects them with one edge each.
    """
    session_users = get_session_items(actions, "user_id")
    shared_sessions = materialize(
        session_users.groupBy("group")
        .agg(F.min("item").alias("source"), count("*").alias("users"))
        .filter("users > 1")
    )
    edges = materialize(
        look_up(session_users, shared_sessions, "group", ["item"])
        .filter("item != source")
        .selectExpr("source", "item AS target")
        .distinct()
    )
    components = materialize(graphs.connected_components(edges))
    component_stats = materialize(
        components.groupBy("component").agg(
            F.min("node").alias("least"), count("*").alias("size")
        )
    )
    return (
        drop_nulls(actions, "user_id")
        .selectExpr("user_id AS node")
        .distinct()
        .join(
            look_up(components, component_stats, "component", ["node"]), "node", "left"
        )
        .selectExpr(
            "node AS user_id",
            "nvl(least, node) AS group_id",
            "nvl(size, 1) AS group_size",
        )
    )
