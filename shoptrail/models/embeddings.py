"""Product embeddings learned from click co-occurrence within a short context window.

The co-occurrence matrix is factorised with alternating least squares (ALS). Unlike word2vec, ALS
keeps the model partitioned, so the catalogue need not fit on one machine.
"""

from math import ceil

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc,
    explode,
    expr,
    lit,
    sqrt,
    zip_with,
)

from shoptrail.operators.actions import drop_nulls
from shoptrail.operators.ordering import with_global_row_number, parallelism
from shoptrail.operators.products import build_click_sequences
from shoptrail.sources.scratch import materialize

# Number of subsequent clicks that count as a click's neighbours.
CONTEXT_WINDOW = 2


def embed_products(actions: DataFrame, size: int = 32, seed: int = 42) -> DataFrame:
    """Return each clicked product's ``session_count`` and L2-normalised ``embedding``."""
    pair_counts = _count_neighbour_pairs(actions)
    product_counts = pair_counts.filter("product_id = other_id").selectExpr(
        "product_id", "session_count"
    )
    products = materialize(with_global_row_number(product_counts, ["product_id"], "id"))
    if products.isEmpty():
        return product_counts.withColumn("embedding", array().cast("array<float>"))
    blocks = parallelism(products)
    items = materialize(_assign_item_ids_by_category(actions, product_counts, blocks))
    ratings = materialize(
        pair_counts.join(products.selectExpr("product_id", "id AS user"), "product_id")
        .join(items.selectExpr("product_id AS other_id", "id AS item"), "other_id")
        .selectExpr("user", "item", "log1p(session_count) AS rating")
    )
    als = ALS(
        rank=size,
        implicitPrefs=True,
        alpha=40.0,
        regParam=0.1,
        maxIter=6,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        seed=seed,
        # Persisting the model would also compute the final user factors, which are unused.
        finalStorageLevel="NONE",
    )
    return (
        als.fit(ratings)
        .itemFactors.withColumn("length", sqrt(_dot(col("features"), col("features"))))
        .join(items, "id")
        .selectExpr(
            "product_id",
            "session_count",
            "transform(features, value -> float(nvl(try_divide(value, length), 0))) AS embedding",
        )
    )


def _assign_item_ids_by_category(
    actions: DataFrame, products: DataFrame, blocks: int
) -> DataFrame:
    """Add an ``id`` that co-locates each category's products in equal-sized ALS blocks.

    ALS partitions by id modulo the block count and sends each vector to every block containing one
    of its neighbours. Neighbours often share a category, so co-locating them reduces shuffle. Only
    user factors are randomly initialised, so item ids don't affect the learned embeddings.
    """
    top_categories = (
        drop_nulls(actions, "click_product_id")
        .groupBy(col("click_product_id").alias("product_id"), "click_category_id")
        .count()
        .groupBy("product_id")
        .agg(expr("max((count, click_category_id)).click_category_id AS category"))
    )
    numbered_df = with_global_row_number(
        products.join(top_categories, "product_id"), ["category", "product_id"], "place"
    )
    block_size = ceil(products.count() / blocks)
    id_expr = (
        f"(place - 1) % {block_size} * {blocks} + (place - 1) div {block_size} AS id"
    )
    return numbered_df.selectExpr(*products.columns, id_expr)


def _count_neighbour_pairs(actions: DataFrame) -> DataFrame:
    """Count distinct sessions per pair of neighbouring products, including self-pairs.

    A bot that repeats a pair within a session counts once. Counts are symmetric, so each pair is
    counted in one direction and then mirrored.
    """
    next_cols = [f"next_{offset}" for offset in range(1, CONTEXT_WINDOW + 1)]
    cooccurrences = build_click_sequences(actions, CONTEXT_WINDOW).withColumn(
        "near", explode(array("product_id", *next_cols))
    )
    session_pairs = drop_nulls(cooccurrences, "near").selectExpr(
        "session_id",
        "least(product_id, near) AS low",
        "greatest(product_id, near) AS high",
    )
    return (
        materialize(session_pairs.distinct().groupBy("low", "high").count())
        .withColumn("product_id", expr("explode(array_distinct(array(low, high)))"))
        .selectExpr(
            "product_id",
            "if(product_id = low, high, low) other_id",
            "count session_count",
        )
    )


def find_similar_products(
    embeddings: DataFrame, product_id: int, limit: int = 10
) -> DataFrame:
    """Return the ``limit`` products nearest to ``product_id``, with their cosine ``similarity``."""
    query_row = embeddings.filter(col("product_id") == product_id).first()
    if query_row is None:
        raise KeyError(f"product {product_id} has no embedding")
    return (
        embeddings.filter(col("product_id") != product_id)
        .select(
            "product_id",
            _dot(col("embedding"), lit(query_row.embedding)).alias("similarity"),
        )
        .orderBy(desc("similarity"), "product_id")
        .limit(limit)
    )


def _dot(left: Column, right: Column) -> Column:
    terms = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(terms, lit(0.0), lambda acc, x: acc + x)
