"""Streaming windowed counts, aggregated in Spark's state store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shoptrail.functions.clock import time_key
from shoptrail.operators import categories
from shoptrail.operators.actions import (
    ACTION_TYPES,
    drop_nulls,
    action_type_counts,
    parse_actions,
)
from shoptrail.sources.loads import LoadTable
from shoptrail.streaming.runner import StreamJob


def _write_batch(table: LoadTable, batch_id: int, totals: DataFrame) -> None:
    if table.holds(batch_id):
        # The batch is already committed, but must still be evaluated to advance the state store.
        totals.write.format("noop").mode("append").save()
    else:
        table.add(totals, batch_id)


def _get_latest_totals(
    df: DataFrame, keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Return the latest totals per key. Totals never decrease, so the maximum is the latest."""
    return df.groupBy(*keys).agg(*(F.max(name).alias(name) for name in count_cols))


class MinuteActivity(StreamJob):
    """Maintains ``minute_activity``: actions, searches, clicks, orders and payments per minute."""

    output_mode = "update"
    COUNTS = (
        "action_count",
        *(f"{action_type}_actions" for action_type in ACTION_TYPES),
    )

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = "minute timestamp_ntz, " + ", ".join(
            f"{name} bigint" for name in self.COUNTS
        )
        self.published = self.stored(
            "minute_activity",
            schema,
            lambda totals: _get_latest_totals(totals, ["minute"], self.COUNTS),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            drop_nulls(parse_actions(stream), "action_time")
            .groupBy(F.window("action_time", "1 minute"))
            .agg(count("*").alias("action_count"), *action_type_counts())
            .selectExpr("window.start AS minute", *self.COUNTS)
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        _write_batch(self.published, batch_id, batch_df)

    def result(self) -> DataFrame:
        minute_key = time_key("minute", "minute").alias("minute_key")
        return self.published.read().select(minute_key, *self.COUNTS)


class TopCategories(StreamJob):
    """Maintains ``hourly_top_categories``: top ten per 1-hour window, sliding every 10 minutes."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = (
            f"window_start timestamp_ntz, category_rank int, {categories.COUNTS_SCHEMA}"
        )
        self.published = self.stored("hourly_top_categories", schema, self._rank)

    def prepare(self, stream: DataFrame) -> DataFrame:
        window = F.window("action_time", "1 hour", "10 minutes")
        totals = categories.counts(
            drop_nulls(parse_actions(stream), "action_time"), [window]
        )
        return totals.selectExpr(
            "window.start AS window_start", "category_id", *categories.COUNTS
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Totals never decrease, so a category outside the top ten can't enter until it is updated.
        _write_batch(
            self.published,
            batch_id,
            categories.top_categories(batch_df, ["window_start"]),
        )

    @staticmethod
    def _rank(df: DataFrame) -> DataFrame:
        totals = _get_latest_totals(
            df, ["window_start", "category_id"], categories.COUNTS
        )
        return categories.top_categories(totals, ["window_start"])


def stream_minute_activity(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the log into per-minute counts of searches, clicks, orders and payments."""
    return MinuteActivity(spark, output).replay(source)


def stream_top_categories(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the log into the top ten categories per 1-hour window, sliding every 10 minutes."""
    return TopCategories(spark, output).replay(source)
