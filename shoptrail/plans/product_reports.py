"""Product and order reports."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.clock import DAY
from shoptrail.operators import networks, patterns, products
from shoptrail.plans.inputs import read_actions
from shoptrail.sources.tables import read_products


def city_top_products(spark: SparkSession, source: str) -> DataFrame:
    """Find the three most clicked catalogue products per city, with name and status."""
    return products.top_products_by_city(
        read_actions(spark, source), read_products(spark, source)
    )


def product_performance(spark: SparkSession, source: str) -> DataFrame:
    """Report sales per product, including unsold products and ids missing from the catalogue."""
    return products.compute_product_metrics(
        read_actions(spark, source), read_products(spark, source)
    )


def products_also_clicked(spark: SparkSession, source: str) -> DataFrame:
    """For each product, list the ten products most often co-clicked in the same session."""
    return products.also_clicked(read_actions(spark, source))


def order_payment_match(spark: SparkSession, source: str) -> DataFrame:
    """Match each ordered product to the same user's payment within a day, across sessions."""
    return products.match_payments(
        products.get_purchases(read_actions(spark, source)), within=DAY
    )


def frequent_order_sets(spark: SparkSession, source: str) -> DataFrame:
    """Find frequent itemsets of two to four products that occur in at least 0.01% of baskets."""
    return patterns.order_sets(read_actions(spark, source))


def product_click_rank(spark: SparkSession, source: str) -> DataFrame:
    """Score products by their centrality in the product-to-product click graph."""
    return networks.product_rank(read_actions(spark, source))
