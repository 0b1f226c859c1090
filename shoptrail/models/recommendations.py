"""Product recommendations based on a user's category affinity and product popularity.

A product's score is the number of products that the user clicked in its category, times its share
of that category's visitors. A global popularity term is added so that top products are candidates
for every user, and users whose categories have too few candidates still get a full list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, expr, unix_date

from shoptrail.models.training import find_holdout_cutoff
from shoptrail.operators.actions import drop_nulls
from shoptrail.operators.ordering import with_global_row_number, top_per_group
from shoptrail.operators.skew import look_up
from shoptrail.sources.scratch import materialize, self_contained

# Weight of global popularity, expressed as an equivalent number of the user's own clicks.
SHOP_WEIGHT = 64
_PLACES_PER_ROW = 1000


@self_contained
def recommend(clicks: DataFrame, limit: int = 10) -> DataFrame:
    """Return each user's top ``limit`` products from ``clicks``, excluding those they clicked.

    Products are ranked by popularity within each ``shelf``: one ranking per category and one
    global ranking. A user's best candidates in a ranking are within its top ``limit`` + n, where n
    is the number of products they clicked in it. Pruning the rest is therefore exact, and the cost
    is linear in the clicks. Every user joins to the global ranking and its top positions, so those
    hot keys are salted in the joins.
    """
    interactions = materialize(
        clicks.selectExpr(
            "user_id",
            "click_product_id AS product_id",
            "click_category_id AS category_id",
        ).distinct()
    )
    products = materialize(_aggregate_product_stats(interactions))
    ranked_products = materialize(
        with_global_row_number(
            _with_shelf_key(products), ["shelf", desc("users"), "product_id"], "place"
        )
    )
    ranking_stats = materialize(
        ranked_products.groupBy("shelf").agg(
            F.min("place").alias("first"),
            F.max("place").alias("last"),
            F.sum("users").alias("shelf_users"),
        )
    )
    total_popularity = ranking_stats.agg(F.max("shelf_users")).first()[0] or 1
    user_clicks = interactions.withColumnRenamed("category_id", "clicked_under")
    enriched_clicks = look_up(user_clicks, products, "product_id", ["user_id"])
    # Clicks logged under a category other than the product's primary one don't add to affinity.
    affinity_sql = (
        "count_if(shelf != 'shop' AND nvl(clicked_under = category_id, true))"
    )
    user_affinities = materialize(
        _with_shelf_key(enriched_clicks)
        .groupBy("user_id", "shelf")
        .agg(count("*").alias("count"), expr(affinity_sql).alias("liking"))
    )
    candidates = (
        look_up(user_affinities, ranking_stats, "shelf", ["user_id"])
        .withColumn("last", expr(f"least(last, first + count + {limit - 1})"))
        .withColumn("row", expr(f"explode(sequence(first, last, {_PLACES_PER_ROW}))"))
        .withColumn("row_end", expr(f"least(last, row + {_PLACES_PER_ROW - 1})"))
        .selectExpr(
            "user_id",
            "liking",
            "shelf_users",
            "explode(sequence(row, row_end)) AS place",
        )
    )
    score_sql = (
        f"max(users * (liking / shelf_users + {SHOP_WEIGHT} / {total_popularity}))"
    )
    scored = (
        look_up(candidates, ranked_products, "place", ["user_id"])
        .groupBy("user_id", "product_id")
        .agg(expr(score_sql).alias("score"))
        .join(interactions, ["user_id", "product_id"], "anti")
    )
    order_by = [desc("score"), "product_id"]
    return top_per_group(scored, ["user_id"], order_by, limit, "product_rank").select(
        "user_id", "product_rank", "product_id", "score"
    )


def _aggregate_product_stats(interactions: DataFrame) -> DataFrame:
    """Return each product's distinct ``users`` count and its primary category by user count."""
    primary_categories = (
        drop_nulls(interactions, "category_id")
        .groupBy("product_id", "category_id")
        .count()
        .groupBy("product_id")
        .agg(expr("min(struct(-count, category_id)).category_id AS category_id"))
    )
    popularity = interactions.groupBy("product_id").agg(
        count_distinct("user_id").alias("users")
    )
    return popularity.join(primary_categories, "product_id", "left")


def _with_shelf_key(df: DataFrame) -> DataFrame:
    ranking_key_sql = "explode(array('shop', string(category_id))) AS shelf"
    return drop_nulls(df.selectExpr("*", ranking_key_sql), "shelf")


def recommend_from_history(actions: DataFrame, limit: int = 10) -> DataFrame:
    """Generate recommendations from the product clicks before the holdout week."""
    actions, cutoff = find_holdout_cutoff(actions)
    clicks = drop_nulls(actions, "user_id", "click_product_id")
    return recommend(clicks.filter(unix_date("action_date") < cutoff), limit)
