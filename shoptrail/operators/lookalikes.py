"""Approximate nearest-neighbour search for users with similar category interests.

To avoid an all-pairs comparison, users are sorted by their top categories and compared only with
those nearby in the sort order. This is repeated with several seeded category weightings, each of
which surfaces different candidates. The work per user is constant, and the sort distributes users
with identical interests evenly, however many there are.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from shoptrail.operators.actions import drop_nulls
from shoptrail.operators.ordering import (
    with_global_row_number,
    parallelism,
    top_per_group,
)
from shoptrail.sources.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def build_interest_profiles(actions: DataFrame) -> DataFrame:
    """Return each user's clicked ``categories`` and their ``clicks`` counts as parallel arrays."""
    return (
        drop_nulls(actions, "user_id", "click_category_id")
        .groupBy("user_id", "click_category_id")
        .count()
        .groupBy("user_id")
        .agg(
            expr("sort_array(collect_list(struct(click_category_id, count))) AS liked")
        )
        .selectExpr(
            "user_id", "liked.click_category_id AS categories", "liked.count AS clicks"
        )
    )


def find_nearest_users(
    actions: DataFrame, limit: int = 5, num_orderings: int = 8, block_size: int = 512
) -> DataFrame:
    """Find ``limit`` similar users per user, with the exact cosine similarity of their profiles.

    Each ordering is split into blocks of ``block_size`` users, and every block is compared with
    itself and the next, so the result depends only on the data and not on the cluster.

    Increasing ``num_orderings`` or ``block_size`` improves recall.
    """
    profiles = materialize(build_interest_profiles(actions))
    num_users = profiles.count() or 1
    block_size = max(block_size, limit)
    uniform_sql = "(pmod(xxhash64(ordering, category), 1000000) + 0.5D) / 1000000"
    sort_key_sql = f"""sort_array(zip_with(categories, clicks, (category, n) -> struct(
        pow(n, 2) / if(ordering = 0, -1, ln({uniform_sql})) AS priority, category AS id))).id"""
    replicated = profiles.selectExpr(
        "*", f"explode(sequence(0, {num_orderings - 1})) AS ordering"
    )
    order_by = ["ordering", "favourites", "user_id"]
    block_sql = f"(place - 1) % {num_users} div {block_size}"
    candidates = (
        with_global_row_number(
            replicated.withColumn("favourites", expr(sort_key_sql)), order_by, "place"
        )
        .selectExpr(
            *replicated.columns, f"explode(array({block_sql}, {block_sql} + 1)) AS pool"
        )
        .repartition(parallelism(profiles), "ordering", "pool")
        .groupBy("ordering", "pool")
        .applyInPandas(
            lambda pool: _find_nearest_in_pool(
                pool.sort_values("user_id"), min(limit, len(pool) - 1)
            ),
            "user_id bigint, neighbour_id bigint, similarity double",
        )
        .groupBy("user_id", "neighbour_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    rank_order = [desc("similarity"), "neighbour_id"]
    return top_per_group(
        candidates, ["user_id"], rank_order, limit, "neighbour_rank"
    ).select("user_id", "neighbour_rank", "neighbour_id", "similarity")


def _find_nearest_in_pool(pool: pd.DataFrame, limit: int) -> pd.DataFrame:
    categories, col_idx = np.unique(
        np.concatenate(list(pool["categories"])), return_inverse=True
    )
    row_idx = np.arange(len(pool)).repeat(pool["categories"].map(len))
    vectors = np.zeros((len(pool), len(categories)))
    vectors[row_idx, col_idx] = np.concatenate(list(pool["clicks"]))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -1)
    nearest_idx = np.argpartition(-similarities, limit, axis=1)[:, :limit]
    user_ids = pool["user_id"].to_numpy()
    return pd.DataFrame(
        {
            "user_id": user_ids.repeat(limit),
            "neighbour_id": user_ids[nearest_idx].ravel(),
            "similarity": np.take_along_axis(similarities, nearest_idx, axis=1)
            .ravel()
            .clip(max=1),
        }
    )
