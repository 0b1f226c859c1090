"""Raw log parsing and aggregations that depend only on the actions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, when

from shoptrail.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    to_epoch_seconds,
    time_key,
    from_epoch_seconds,
    parse_date,
    parse_timestamp,
)
from shoptrail.functions.text import parse_id_list
from shoptrail.sources import schemas

# An action's type is inferred from its non-null columns. It may have several types, or none.
ACTION_TYPES = {
    "search": "search_keyword",
    "click": "click_category_id",
    "order": "order_category_ids",
    "pay": "pay_category_ids",
}


def parse_actions(log: DataFrame) -> DataFrame:
    """Parse the raw log into typed columns without dropping any rows.

    Invalid times, empty keywords and empty session ids become null, and id lists become arrays.
    ``date`` stays a string because task date ranges use string comparison. Two columns are added:
    ``action_date``, the date if it is valid, and ``ts``, the time in epoch seconds.
    """
    return log.withColumns(
        {
            "action_date": parse_date("date"),
            "action_time": parse_timestamp("action_time"),
            "session_id": expr("nullif(session_id, '')"),
            "search_keyword": expr("nullif(search_keyword, '')"),
            **{name: parse_id_list(name) for name in schemas.ID_LIST_COLUMNS},
        }
    ).withColumn("ts", to_epoch_seconds("action_time"))


def cast_log_columns(log: DataFrame) -> DataFrame:
    """Cast the log's thirteen columns to their storage types, preserving raw session ids."""
    actions = parse_actions(log.withColumn("logged_session", col("session_id")))
    return actions.withColumn("session_id", col("logged_session")).select(
        "action_date", *schemas.LOG.names[1:]
    )


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    for name in columns:
        if name in ("action_date", "action_time", "ts"):
            # Predicate pushdown would inline the parsing into the filter and evaluate it twice.
            # Spark can't push the filter past a generator.
            df = df.withColumn(name, expr(f"explode(array({name}))"))
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def action_type_counts(*types: str) -> list[Column]:
    """Build a ``<type>_actions`` count aggregate per given action type (default: all four)."""
    return [
        count(ACTION_TYPES[name]).alias(f"{name}_actions")
        for name in types or ACTION_TYPES
    ]


def sums(*columns: str) -> list[Column]:
    """Build a sum aggregate for each column, aliased to the column's name."""
    return [expr(f"sum({name}) AS {name}") for name in columns]


def activity_by_time_key(actions: DataFrame) -> DataFrame:
    """Count actions and distinct sessions per day (in both key formats), hour and minute."""
    period_counts = (
        drop_nulls(actions, "ts")
        .selectExpr("*", f"explode(array({MINUTE}, {HOUR}, {DAY})) AS width")
        .groupBy("width", expr("ts - pmod(ts, width) AS start"))
        .agg(
            count("*").alias("action_count"),
            count_distinct("session_id").alias("session_count"),
        )
        .withColumn("start", from_epoch_seconds("start"))
    )
    bucket_widths = {"date": DAY, "date_key": DAY, "hour": HOUR, "minute": MINUTE}
    time_keys = {
        grain: when(col("width") == width, time_key("start", grain))
        for grain, width in bucket_widths.items()
    }
    return (
        period_counts.withColumns(time_keys)
        .unpivot(
            ["action_count", "session_count"], list(time_keys), "grain", "time_key"
        )
        .filter("time_key IS NOT NULL")
        .select("grain", "time_key", "action_count", "session_count")
    )
