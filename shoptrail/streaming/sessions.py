"""Streaming aggregation of sessions and visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, current_timestamp, expr, unix_millis

from shoptrail.functions.measures import STEP_BUCKETS, VISIT_BUCKETS
from shoptrail.operators import sessions, visits
from shoptrail.operators.actions import action_type_counts, parse_actions, sums
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_users, create_local_dataframe
from shoptrail.streaming.runner import StreamJob


class SessionRollup(StreamJob):
    """Maintain ``session_rollup``: each session's summary, keywords and clicked categories."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        array_columns_ddl = (
            "search_keywords array<string>, click_category_ids array<bigint>"
        )
        schema = f"{sessions.SUMMARY_SCHEMA}, {array_columns_ddl}"
        self.published = self.stored("session_rollup", schema, sessions.combine_rollups)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_actions(stream).select(
            "session_id",
            "user_id",
            "action_time",
            "search_keyword",
            "click_category_id",
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.published.add(sessions.rollup(batch_df), batch_id)


class SessionHistogram(StreamJob):
    """Maintain ``session_counters``: known users' session counts in total, by duration and depth.

    The streaming state holds each session's totals and the timestamps of the batches that updated
    them. Each batch stores the new totals, versioned by its own timestamp. The timestamps identify
    which earlier batches hold the previous totals, so the job can decrement each updated session's
    old buckets and increment its new ones.
    """

    output_mode = "update"
    COUNTERS = (
        ("total", "all"),
        *(("visit_length", label) for label in VISIT_BUCKETS),
        *(("step_length", label) for label in STEP_BUCKETS),
    )

    def __init__(
        self, spark: SparkSession, users: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self.users = users
        self.versions = self.stored(
            "counted_sessions", f"{sessions.SUMMARY_SCHEMA}, batch bigint"
        )
        self.published = self.stored(
            "session_counters",
            "measure string, bucket string, session_count bigint",
            lambda deltas: deltas.groupBy("measure", "bucket").agg(
                *sums("session_count")
            ),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the batch timestamp, which is stable across retries.
        actions = parse_actions(stream).withColumn(
            "batch", unix_millis(current_timestamp())
        )
        return sessions.summarize(
            actions, expr("sort_array(collect_set(batch), false) batches")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        current_totals = materialize(
            batch_df.selectExpr(
                *sessions.SUMMARY_COLUMNS,
                "batches[0] AS batch",
                "get(batches, 1) AS previous",
            )
        )
        current_version, previous_versions = current_totals.agg(
            F.max("batch"), collect_set("previous")
        ).first()
        if current_version is not None:
            self.versions.add(current_totals, current_version)
        previous_keys = current_totals.selectExpr("session_id", "previous AS batch")
        previous_totals = self.versions.rows_of(previous_versions).join(
            previous_keys, previous_keys.columns, "semi"
        )
        signed_totals = previous_totals.selectExpr(
            *sessions.SUMMARY_COLUMNS, "-1L AS sign"
        ).union(current_totals.selectExpr(*sessions.SUMMARY_COLUMNS, "1L"))
        deltas = (
            sessions.with_buckets(
                sessions.join_user_attributes(signed_totals, self.users)
            )
            .selectExpr(
                "stack(3, 'total', 'all', 'visit_length', visit_bucket, 'step_length', step_bucket)"
                " AS (measure, bucket)",
                "sign AS session_count",
            )
            .filter("bucket IS NOT NULL")
        )
        zero_counts = create_local_dataframe(
            self.spark, [(*key, 0) for key in self.COUNTERS], self.published.schema
        )
        self.published.add(
            self.published.combine(deltas.unionByName(zero_counts)), batch_id
        )


class UserVisits(StreamJob):
    """Maintain ``user_visits``: each user's activity, sessionized on gaps of over 30 minutes.

    A late action may extend a stored visit or merge two visits into one.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = """
            user_id bigint, start_time timestamp_ntz, end_time timestamp_ntz,
            step_length bigint, pay_actions bigint
        """
        self.published = self.stored("user_visits", schema, self._join)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_actions(stream).select(
            "user_id", "action_time", "ts", "pay_category_ids"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_visits = visits.build_partial_visits(
            batch_df, "user_id", *action_type_counts("pay")
        )
        self.published.add(self._join(partial_visits), batch_id)

    @staticmethod
    def _join(partial_visits: DataFrame) -> DataFrame:
        merged_visits = visits.merge_partial_visits(
            partial_visits, "user_id", ("step_length", "pay_actions")
        )
        return merged_visits.select(partial_visits.columns)


def stream_session_rollup(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the log into an incrementally updated table of session summaries."""
    return SessionRollup(spark, output).replay(source)


def stream_session_histogram(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the log into sixteen counters, moving sessions between buckets as they grow."""
    return SessionHistogram(spark, read_users(spark, source), output).replay(source)


def stream_user_visits(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the log into per-user visits, across browsers and session IDs."""
    return UserVisits(spark, output).replay(source)
