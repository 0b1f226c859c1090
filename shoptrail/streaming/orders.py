"""Streaming detection of orders that weren't paid in time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit

from shoptrail.functions.clock import (
    MINUTE,
    epoch_seconds_to_date,
    to_epoch_seconds,
    from_epoch_seconds,
)
from shoptrail.operators import products
from shoptrail.operators.actions import parse_actions
from shoptrail.sources.loads import days_of
from shoptrail.sources.scratch import materialize
from shoptrail.streaming.runner import StreamJob

PAYMENT_TIMEOUT_SECONDS = 30 * MINUTE

_ORDER_LINE_KEY = ("user_id", "order_time", "product_id")


class UnpaidOrders(StreamJob):
    """Maintain ``unpaid_orders``: order lines with no payment within 30 minutes.

    An order and its payment may arrive out of order, so payments are stored too. Each batch reads
    only the date partitions within 30 minutes of one of its rows, and appends the orders that are
    newly unpaid or newly settled.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        order_line_schema = "user_id bigint, order_time timestamp_ntz, product_id bigint, settled boolean"
        payment_schema = "user_id bigint, product_id bigint, pay_time timestamp_ntz"
        self.published = self.stored(
            "unpaid_orders", order_line_schema, self._still_unpaid, "order_time"
        )
        self.payments = self.stored("payments", payment_schema, dated_by="pay_time")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return products.get_purchases(parse_actions(stream))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        events = materialize(batch_df.distinct())
        boundary_dates = array(
            epoch_seconds_to_date(f"ts - {PAYMENT_TIMEOUT_SECONDS}"),
            epoch_seconds_to_date(f"ts + {PAYMENT_TIMEOUT_SECONDS}"),
        )
        days = days_of(events, explode(boundary_dates))
        stored_orders = self.published.read(days)
        stored_order_events = stored_orders.select(
            "user_id",
            "product_id",
            to_epoch_seconds("order_time"),
            lit(True),
            lit(False),
        )
        stored_payment_events = self.payments.read(days).select(
            "user_id", "product_id", to_epoch_seconds("pay_time"), lit(False), lit(True)
        )
        changes = (
            products.match_payments(
                events.union(stored_order_events).union(stored_payment_events),
                PAYMENT_TIMEOUT_SECONDS,
            )
            .join(
                stored_orders.selectExpr(*_ORDER_LINE_KEY, "true AS listed"),
                list(_ORDER_LINE_KEY),
                "left",
            )
            .withColumn("settled", col("pay_time").isNotNull())
            .filter("settled = nvl(listed, false)")
        )
        self.published.add(changes, batch_id)
        self.payments.add(
            events.filter("paid").withColumn("pay_time", from_epoch_seconds("ts")),
            batch_id,
        )

    @staticmethod
    def _still_unpaid(changes: DataFrame) -> DataFrame:
        return (
            changes.groupBy(*_ORDER_LINE_KEY)
            .agg(expr("bool_or(settled) settled"))
            .filter("NOT settled")
        )

    def result(self) -> DataFrame:
        due_time = (
            f"order_time + INTERVAL {PAYMENT_TIMEOUT_SECONDS} SECONDS AS due_time"
        )
        return self.published.read().selectExpr(*_ORDER_LINE_KEY, due_time)


def stream_unpaid_orders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the log into a table of order lines not paid within 30 minutes, for reminders."""
    return UnpaidOrders(spark, output).replay(source)
