"""Session summaries, with one row per session id, and statistics computed from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, grouping_id, lit

from shoptrail.functions.clock import (
    HOUR,
    MINUTE,
    seconds_between,
    to_epoch_seconds,
    time_bucket,
    from_epoch_seconds,
)
from shoptrail.functions.measures import (
    STEP_BUCKETS,
    VISIT_BUCKETS,
    rounded_ratio,
    step_bucket,
    visit_bucket,
)
from shoptrail.operators.actions import drop_nulls, action_type_counts, sums
from shoptrail.operators.ordering import with_time_slice

SEGMENT_COLUMNS = ("professional", "city", "sex")
USER_ATTRIBUTES = ("age", *SEGMENT_COLUMNS)
SUMMARY_COLUMNS = (
    "session_id",
    "user_id",
    "start_time",
    "end_time",
    "visit_length",
    "step_length",
)
SUMMARY_SCHEMA = """
    session_id string, user_id bigint, start_time timestamp_ntz, end_time timestamp_ntz,
    visit_length bigint, step_length bigint
"""
BUCKET_COUNT_COLUMNS = (
    *(f"visit_length_{label}" for label in VISIT_BUCKETS),
    *(f"step_length_{label}" for label in STEP_BUCKETS),
)


def summarize(
    actions: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate actions into ``SUMMARY_COLUMNS`` and ``extra_aggs`` per session and ``by`` group.

    Each session is assigned its minimum user id. Actions without a valid timestamp count as steps,
    but do not affect the start and end times.
    """
    base_aggs = (
        "min(user_id) AS user_id",
        "min(action_time) AS start_time",
        "max(action_time) AS end_time",
        "count(*) AS step_length",
    )
    return _aggregate_sessions(
        drop_nulls(actions, "session_id"), by, base_aggs, extra_aggs
    )


def combine(parts: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial summaries into full session summaries."""
    base_aggs = (
        "min(user_id) AS user_id",
        "min(start_time) AS start_time",
        "max(end_time) AS end_time",
        "sum(step_length) AS step_length",
    )
    return _aggregate_sessions(parts, by, base_aggs, extra_aggs)


def _aggregate_sessions(
    df: DataFrame,
    by: Sequence[str],
    base_aggs: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    sessions = df.groupBy(*by, "session_id").agg(*map(expr, base_aggs), *extra_aggs)
    extra_columns = [
        name for name in sessions.columns if name not in (*by, *SUMMARY_COLUMNS)
    ]
    return sessions.withColumn(
        "visit_length", seconds_between("start_time", "end_time")
    ).select(*by, *SUMMARY_COLUMNS, *extra_columns)


def rollup(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize sessions with their sorted, distinct search keywords and clicked categories."""
    return summarize(
        actions,
        expr("sort_array(collect_set(search_keyword)) AS search_keywords"),
        expr("sort_array(collect_set(click_category_id)) AS click_category_ids"),
        by=by,
    )


def combine_rollups(parts: DataFrame) -> DataFrame:
    """Merge partial :func:`rollup` results into one row per session."""
    union_aggs = (
        expr(f"sort_array(array_distinct(flatten(collect_list({name})))) AS {name}")
        for name in ("search_keywords", "click_category_ids")
    )
    return combine(parts, *union_aggs)


def join_user_attributes(df: DataFrame, users: DataFrame) -> DataFrame:
    """Join user attributes on ``user_id``, dropping rows with unknown users.

    The users table grows with the log, so there is no join hint: Spark broadcasts the table only
    while it is small, and otherwise splits the skewed partitions of very active users.
    """
    return df.join(users.select("user_id", *USER_ATTRIBUTES), "user_id")


def aggregate_by_segment(
    df: DataFrame, keys: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Sum ``count_columns`` per key, separately for each profession, city and sex.

    ``df`` must have the columns added by :func:`join_user_attributes`.
    """
    return (
        df.unpivot(
            [*keys, *count_columns],
            list(SEGMENT_COLUMNS),
            "attribute",
            "attribute_value",
        )
        .filter("attribute_value IS NOT NULL")
        .groupBy(*keys, "attribute", "attribute_value")
        .agg(*sums(*count_columns))
    )


def with_buckets(sessions: DataFrame) -> DataFrame:
    """Add each session's ``visit_bucket`` and ``step_bucket``."""
    return sessions.withColumns(
        {"visit_bucket": visit_bucket(), "step_bucket": step_bucket()}
    )


def compute_histogram(sessions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count sessions per key, in total (``session_count``) and by ``BUCKET_COUNT_COLUMNS``."""
    conditions = (
        *(f"visit_bucket = '{label}'" for label in VISIT_BUCKETS),
        *(f"step_bucket = '{label}'" for label in STEP_BUCKETS),
    )
    count_aggs = (
        expr(f"count_if({condition}) AS {name}")
        for condition, name in zip(conditions, BUCKET_COUNT_COLUMNS)
    )
    return (
        with_buckets(sessions)
        .groupBy(*keys)
        .agg(count("*").alias("session_count"), *count_aggs)
    )


def compute_bucket_ratios(histogram: DataFrame) -> DataFrame:
    """Convert :func:`compute_histogram` counts to ratios of ``session_count``, to two decimals."""
    ratios = {
        f"{name}_ratio": rounded_ratio(name, "session_count")
        for name in BUCKET_COUNT_COLUMNS
    }
    return histogram.withColumns(ratios).drop(*BUCKET_COUNT_COLUMNS)


def compute_daily_histogram(sessions: DataFrame) -> DataFrame:
    """Count sessions by start day, duration bucket and depth bucket, with their daily share."""
    day_total = F.sum("session_count").over(Window.partitionBy("start_day"))
    return (
        drop_nulls(sessions, "start_time")
        .groupBy(
            col("start_time").cast("date").alias("start_day"),
            coalesce(visit_bucket(), lit("none")).alias("visit_bucket"),
            step_bucket().alias("step_bucket"),
        )
        .agg(count("*").alias("session_count"))
        .withColumn("day_share", col("session_count") / day_total)
    )


def summarize_segments(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute a cube of session metrics over sex, age decade, profession and city.

    Each user belongs to exactly one segment at the finest grain, so the metrics, including distinct
    users, are additive. Only the pre-aggregated segments are expanded into the 16 grouping sets.
    """
    dimensions = ("sex", "age_decade", "professional", "city")
    user_metrics = (
        summarize(actions, *action_type_counts("pay"))
        .groupBy("user_id")
        .agg(
            expr("count(*) AS session_count"),
            expr("1 AS user_count"),
            expr("count_if(pay_actions > 0) AS paying_sessions"),
            expr("count(visit_length) AS timed_sessions"),
            expr("sum(double(visit_length)) AS seconds"),
            expr("sum(step_length) AS steps"),
        )
    )
    sum_aggs = sums(*user_metrics.columns[1:])
    return (
        join_user_attributes(user_metrics, users)
        .withColumn("age_decade", expr("if(age >= 0, age - age % 10, NULL)"))
        .groupBy(*dimensions)
        .agg(*sum_aggs)
        .cube(*dimensions)
        .agg(grouping_id().cast("int").alias("rolled_up"), *sum_aggs)
        .selectExpr(
            "rolled_up",
            *dimensions,
            "session_count",
            "user_count",
            "paying_sessions",
            "try_divide(seconds, timed_sessions) AS avg_visit_length",
            "steps / session_count AS avg_step_length",
        )
    )


def compute_hourly_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute peak session concurrency and its time for each hour in which a session starts.

    A session opens at its start time and closes one second after its end time. Running totals are
    computed within each hour, then a cumulative sum over one row per hour carries the sessions
    that are still open into later hours.
    """
    deltas = (
        drop_nulls(sessions, "start_time")
        .select(
            to_epoch_seconds("start_time").alias("opens"),
            to_epoch_seconds("end_time").alias("ends"),
        )
        # The third event has a zero delta and makes the hour's first second a peak candidate.
        .selectExpr(
            f"""stack(3, opens, 1, 1, ends + 1, -1, 0, floor(opens / {HOUR}) * {HOUR}, 0, 0)
            AS (ts, change, started)"""
        )
        .groupBy("ts")
        .agg(*sums("change", "started"))
    )
    hourly_stats = (
        deltas.withColumn("hour", time_bucket("ts", HOUR))
        .withColumn(
            "rise", F.sum("change").over(Window.partitionBy("hour").orderBy("ts"))
        )
        .groupBy("hour")
        .agg(
            *sums("change", "started"),
            expr("max(rise) AS peak_rise"),
            expr("min_by(ts, struct(-rise, ts)) AS peak_ts"),
        )
    )
    open_before_hour = F.sum("change").over(Window.orderBy("hour")) - col("change")
    return (
        hourly_stats.withColumn("peak_open", open_before_hour + col("peak_rise"))
        .filter("started > 0")
        .select(
            from_epoch_seconds(f"hour * {HOUR}").alias("hour_start"),
            "started",
            "peak_open",
            from_epoch_seconds("peak_ts").alias("peak_time"),
        )
    )


def find_peak_activity(actions: DataFrame) -> DataFrame:
    """Find each session's busiest 60-second window, as ``peak_start`` and ``peak_actions``.

    The first minute of each time slice is replicated to the previous slice, so that slices can be
    processed independently.
    """
    count_columns = ["timed_actions", "click_count"]
    timed_actions = drop_nulls(actions, "session_id", "ts").selectExpr(
        "session_id",
        "ts",
        "1L AS timed_actions",
        "nvl2(click_category_id, 1L, 0L) AS click_count",
    )
    in_first_minute = f"pmod(ts, {HOUR}) < {MINUTE}"
    next_minute_window = (
        Window.partitionBy("session_id", "searched")
        .orderBy("ts")
        .rangeBetween(0, MINUTE - 1)
    )
    return (
        with_time_slice(timed_actions, count_columns)
        .selectExpr(
            "*",
            f"explode(if({in_first_minute}, array(slice, slice - 1), array(slice))) searched",
        )
        .withColumn("burst", F.sum("timed_actions").over(next_minute_window))
        .filter("searched = slice")
        .groupBy("session_id")
        .agg(
            F.max("burst").alias("peak_actions"),
            from_epoch_seconds("min_by(ts, struct(-burst, ts))").alias("peak_start"),
            *sums(*count_columns),
        )
    )
