"""Approximate aggregations using sketches whose size is independent of the log size."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
    theta_sketch_agg,
)

from shoptrail.operators.actions import drop_nulls, sums
from shoptrail.operators.tasks import TaskBatch
from shoptrail.sources.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14
# Sampling 2^13 users gives overlap estimates a standard error of at most 0.006.
THETA_BITS = 13
# Maximum rank error of an approximate quantile, as a fraction of the row count.
QUANTILE_ERROR = 1 / 10_000

_REACH_ENTITIES = ("session", "user")


def _reach_sketches() -> list[Column]:
    return [
        hll_sketch_agg(f"{name}_id", HLL_BITS).alias(f"{name}_sketch")
        for name in _REACH_ENTITIES
    ]


def _with_reach_estimates(sketches: DataFrame) -> DataFrame:
    estimates = {
        f"{name}_estimate": hll_sketch_estimate(f"{name}_sketch")
        for name in _REACH_ENTITIES
    }
    return sketches.withColumns(estimates).drop(
        *(f"{name}_sketch" for name in _REACH_ENTITIES)
    )


def estimate_category_reach(actions: DataFrame) -> DataFrame:
    """Count clicks per category exactly, and estimate their distinct sessions and users."""
    return _with_reach_estimates(
        drop_nulls(actions, "click_category_id")
        .groupBy(col("click_category_id").alias("category_id"))
        .agg(count("*").alias("click_count"), *_reach_sketches())
    )


def build_daily_reach_sketches(actions: DataFrame) -> DataFrame:
    """Build mergeable session and user HLL sketches per date, with an exact action count."""
    return (
        drop_nulls(actions, "date")
        .groupBy("date")
        .agg(count("*").alias("action_count"), *_reach_sketches())
    )


def estimate_task_reach(daily_sketches: DataFrame, batch: TaskBatch) -> DataFrame:
    """Count actions and estimate distinct sessions and users in each task's date range.

    Reads only the output of :func:`build_daily_reach_sketches`.
    """
    union_aggs = (
        hll_union_agg(f"{name}_sketch").alias(f"{name}_sketch")
        for name in _REACH_ENTITIES
    )
    per_task = batch.by_task(batch.scan(daily_sketches)).groupBy("task_id")
    return batch.complete(
        _with_reach_estimates(per_task.agg(*sums("action_count"), *union_aggs))
    )


def estimate_session_quantiles(sessions: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of session duration and depth per start day, with the exact max."""
    accuracy = round(1 / QUANTILE_ERROR)
    return (
        drop_nulls(sessions, "start_time")
        .withColumn("start_day", col("start_time").cast("date"))
        .unpivot("start_day", ["visit_length", "step_length"], "measure", "value")
        .groupBy("start_day", "measure")
        .agg(
            count("*").alias("session_count"),
            expr(f"percentile_approx(value, array(0.5, 0.9, 0.99), {accuracy}) AS p"),
            F.max("value").alias("max_value"),
        )
        .selectExpr(
            "start_day",
            "measure",
            "session_count",
            "p[0] p50",
            "p[1] p90",
            "p[2] p99",
            "max_value",
        )
    )


def find_frequent_keywords(actions: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find keywords with at least ``min_share`` of all searches, to within ``min_share / 10``.

    Each task builds one frequent-items sketch, so the long tail is never shuffled. The sketches
    are merged in two stages to keep the final merge fast on a large cluster.
    """
    max_error = min_share / 10
    max_items_tracked = round(4 / max_error)
    top_k = round(2 / min_share)
    return (
        drop_nulls(actions, "search_keyword")
        .withColumn("lot", spark_partition_id() % 256)
        .groupBy("lot")
        .agg(
            expr(
                f"approx_top_k_accumulate(search_keyword, {max_items_tracked}) AS sketch"
            ),
            count("*").alias("total_searches"),
        )
        # Group by a constant so that a log without searches yields no rows, not an empty sketch.
        .groupBy(lit(True).alias("everything"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            *sums("total_searches"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (search_keyword, search_estimate)",
            "total_searches",
        )
        .filter(
            col("search_estimate") >= (min_share - max_error) * col("total_searches")
        )
    )


def estimate_category_overlap(actions: DataFrame, tile_size: int = 16) -> DataFrame:
    """Estimate the Jaccard similarity between the user sets of every pair of categories.

    The log is aggregated to one theta sketch per category. The pairwise matrix is computed in tiles
    of about ``tile_size`` by ``tile_size`` categories. Only tiles on or above the diagonal are
    generated, and the partition count equals the tile count.
    """
    category_sketches = materialize(
        drop_nulls(actions, "click_category_id", "user_id")
        .groupBy("click_category_id")
        .agg(theta_sketch_agg("user_id", THETA_BITS).alias("users"))
    )
    num_bands = max(ceil(category_sketches.count() / tile_size), 1)
    banded = category_sketches.toDF("id", "users").withColumn(
        "band", expr(f"pmod(hash(id), {num_bands})")
    )
    left = banded.selectExpr(
        "id AS a",
        "users AS users_a",
        "band AS row",
        f"explode(sequence(band, {num_bands - 1})) column",
    )
    right = banded.selectExpr(
        "id AS b",
        "users AS users_b",
        "band AS column",
        "explode(sequence(0, band)) AS row",
    )
    tile_keys = ["row", "column"]
    num_tiles = num_bands * (num_bands + 1) // 2
    intersection_size = "theta_sketch_estimate(theta_intersection(users_a, users_b))"
    union_size = (
        f"theta_sketch_estimate(theta_union(users_a, users_b, {THETA_BITS + 1}))"
    )
    return (
        left.repartition(num_tiles, *tile_keys)
        .join(right.repartition(num_tiles, *tile_keys).hint("merge"), tile_keys)
        .filter("row < column OR a < b")
        .selectExpr(
            "least(a, b) AS category_a",
            "greatest(a, b) AS category_b",
            f"least({intersection_size} / {union_size}, 1D) AS overlap_estimate",
        )
    )
