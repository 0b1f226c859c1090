"""Product analytics: click rankings, sales metrics and order-to-payment matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, explode, expr, lit, sequence

from shoptrail.functions.clock import time_bucket, from_epoch_seconds
from shoptrail.functions.text import extract_product_status
from shoptrail.operators.actions import drop_nulls, sums
from shoptrail.operators.categories import COUNTS, explode_item_events
from shoptrail.operators.cooccurrence import get_session_items, count_cooccurrences
from shoptrail.operators.ordering import with_time_slice, top_per_group, with_neighbours
from shoptrail.sources.scratch import self_contained


def top_products_by_city(
    actions: DataFrame, products: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the most clicked catalogue products per city, breaking ties by lowest product id."""
    clicks = (
        drop_nulls(actions, "city_id")
        .groupBy("city_id", col("click_product_id").alias("product_id"))
        .agg(count("*").alias("click_count"))
        .join(products, "product_id")
    )
    order_by = [desc("click_count"), "product_id"]
    return top_per_group(clicks, ["city_id"], order_by, limit, "product_rank").select(
        "city_id",
        "product_rank",
        "product_id",
        "product_name",
        extract_product_status("extend_info").alias("product_status"),
        "click_count",
    )


def compute_product_metrics(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Count clicks, orders, payments and distinct buyers per product in the log or catalogue."""
    sales = (
        explode_item_events(actions, of="product")
        .groupBy("product_id")
        .agg(
            *sums(*COUNTS),
            expr("count(DISTINCT if(pay_count > 0, user_id, NULL)) buyer_count"),
        )
    )
    catalogue = products.select(
        "product_id",
        lit(True).alias("in_catalogue"),
        extract_product_status("extend_info").alias("product_status"),
    )
    return (
        catalogue.join(sales, "product_id", "full")
        .fillna(False, "in_catalogue")
        .fillna(0, [*COUNTS, "buyer_count"])
    )


@self_contained
def also_clicked(actions: DataFrame, limit: int = 10, at_least: int = 2) -> DataFrame:
    """Return each product's top co-clicked products with ``at_least`` or more shared sessions."""
    session_items = get_session_items(actions, "click_product_id")
    return (
        count_cooccurrences(session_items, at_least, best=limit)
        .join(session_items.groupBy("item").count(), "item")
        .selectExpr(
            "item AS product_id",
            "other_rank",
            "other AS other_product_id",
            "shared AS shared_sessions",
            "shared / count AS confidence",
        )
    )


def build_click_sequences(actions: DataFrame, lookahead: int = 1) -> DataFrame:
    """Return each product click with the session's next ones as ``next_1`` to ``next_<lookahead>``.

    Clicks are deduplicated by session, second and product, then ordered by time and product.
    """
    clicks = drop_nulls(actions, "session_id", "ts", "click_product_id").selectExpr(
        "session_id", "ts", "click_product_id AS product_id"
    )
    sliced_clicks = with_time_slice(clicks.distinct())
    lead_specs = {
        f"next_{offset}": ("product_id", offset) for offset in range(1, lookahead + 1)
    }
    return with_neighbours(
        sliced_clicks, ["session_id"], ["ts", "product_id"], lead_specs
    )


def get_purchases(actions: DataFrame) -> DataFrame:
    """Return events (``user_id``, ``product_id``, ``ts``) with ``ordered`` and ``paid`` flags."""
    purchase_actions = actions.filter(
        "order_product_ids IS NOT NULL OR pay_product_ids IS NOT NULL"
    )
    return (
        explode_item_events(drop_nulls(purchase_actions, "user_id", "ts"), of="product")
        .filter("click_count = 0")
        .selectExpr(
            "user_id",
            "product_id",
            "ts",
            "order_count > 0 AS ordered",
            "pay_count > 0 AS paid",
        )
    )


def match_payments(events: DataFrame, within: int) -> DataFrame:
    """Match each distinct order from :func:`get_purchases` to its first payment ``within`` seconds.

    Events are bucketed into periods of that length, and payments are replicated to the previous
    period. A single descending window per period then finds each order's payment, which avoids
    comparing every order with all of the user's payments.
    """
    keys = ["user_id", "product_id"]
    periods = sequence(
        time_bucket(f"if(paid, ts - {within}, ts)", within), time_bucket("ts", within)
    )
    descending_window = Window.partitionBy(*keys, "period").orderBy(desc("ts"))
    return (
        events.groupBy(*keys, "ts")
        .agg(expr("bool_or(ordered) AS ordered"), expr("bool_or(paid) AS paid"))
        .withColumn("period", explode(periods))
        .withColumn(
            "wait", expr("min(if(paid, ts, NULL))").over(descending_window) - col("ts")
        )
        .filter(col("ordered") & (col("period") == time_bucket("ts", within)))
        .withColumn("seconds_to_pay", expr(f"if(wait <= {within}, wait, NULL)"))
        .select(
            "user_id",
            from_epoch_seconds("ts").alias("order_time"),
            "product_id",
            from_epoch_seconds("ts + seconds_to_pay").alias("pay_time"),
            "seconds_to_pay",
        )
    )
