"""Streaming ingestion of the collector's feed."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.actions import sums
from shoptrail.sources.feed import DELIVERY_COUNTS, FeedStore, count_hourly_deliveries
from shoptrail.streaming.runner import StreamJob


class FeedIngest(StreamJob):
    """Maintain the :class:`FeedStore` tables and their ingestion metrics in ``hourly_deliveries``.

    Redelivered messages are deduplicated against the stored tables rather than streaming state,
    so there is no limit on how late a duplicate may arrive.
    """

    table = "action_feed"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.store = FeedStore(spark, self.folder)
        counts_ddl = ", ".join(f"{name} bigint" for name in DELIVERY_COUNTS)
        self.published = self.stored(
            "hourly_deliveries",
            f"received_hour timestamp_ntz, {counts_ddl}",
            lambda partial_counts: partial_counts.groupBy("received_hour").agg(
                *sums(*DELIVERY_COUNTS)
            ),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Write the metrics first: once part of the batch is stored, a retry sees fewer new rows.
        new_messages = self.store.unseen(batch_df)
        self.published.add(count_hourly_deliveries(new_messages), batch_id)
        self.store.add(new_messages)


def stream_feed_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the feed into the action and quarantine tables, and count deliveries per hour."""
    return FeedIngest(spark, output).replay(source)
