"""Sessionize actions into visits, splitting on inactivity gaps longer than 30 minutes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from shoptrail.functions.clock import MINUTE, seconds_between, time_bucket
from shoptrail.operators.actions import drop_nulls, sums

IDLE_TIMEOUT_SECONDS = 30 * MINUTE


def build_partial_visits(
    actions: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Pre-aggregate actions to one row per key and 30-minute tumbling window.

    A gap within a window can't exceed the idle timeout, so visit boundaries are preserved, and
    even a hot key produces at most 48 rows per day.
    """
    return (
        drop_nulls(actions, key, "ts")
        .groupBy(key, time_bucket("ts", IDLE_TIMEOUT_SECONDS).alias("half_hour"))
        .agg(
            F.min("action_time").alias("start_time"),
            F.max("action_time").alias("end_time"),
            count("*").alias("step_length"),
            *extra_aggs,
        )
        .drop("half_hour")
    )


def merge_partial_visits(
    partial_visits: DataFrame, key: str, count_cols: Sequence[str] = ("step_length",)
) -> DataFrame:
    """Merge possibly overlapping partial visits into numbered visits per key, summing counts."""
    key_window = Window.partitionBy(key).orderBy("start_time")
    preceding_rows = key_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        partial_visits.withColumn("last_seen", F.max("end_time").over(preceding_rows))
        .withColumn("pause", seconds_between("last_seen", "start_time"))
        .withColumn(
            "idle_before", expr(f"if(pause > {IDLE_TIMEOUT_SECONDS}, pause, NULL)")
        )
        .withColumn("visit_no", (count("idle_before").over(key_window) + 1).cast("int"))
        .groupBy(key, "visit_no")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            seconds_between("min(start_time)", "max(end_time)").alias("visit_length"),
            *sums(*count_cols),
            F.max("idle_before").alias("idle_before"),
        )
    )
