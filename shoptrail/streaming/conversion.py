"""Streaming conversion rates for page analysis tasks."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, expr, lit

from shoptrail.functions.clock import epoch_seconds_to_date
from shoptrail.functions.literals import build_in_predicate
from shoptrail.operators import flows, paths
from shoptrail.operators.actions import parse_actions, sums
from shoptrail.operators.ordering import with_time_slice
from shoptrail.operators.skew import look_up
from shoptrail.operators.tasks import Task, TaskBatch
from shoptrail.plans.inputs import read_tasks
from shoptrail.sources.loads import days_of
from shoptrail.sources.scratch import materialize
from shoptrail.streaming.runner import StreamJob


class PageConversion(StreamJob):
    """Maintain ``live_conversion``: counts and conversion rates per step of the given page tasks.

    A late page view that falls between two others replaces their transition with two. Each batch
    therefore aggregates the neighboring stored views twice, without and with the new views, and
    appends the delta. Neighboring views are those of the batch's sessions on the affected days and
    on each session's closest days before and after them. The streaming state tracks each session's
    days, so no other day has to be scanned.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, tasks: Sequence[Task], folder: str | None = None
    ):
        super().__init__(spark, folder)
        self.batches = TaskBatch.split(spark, tasks)
        views_schema = """
            session_id string, ts bigint, page_id bigint, date string, view_day date,
            batch_id bigint, views bigint
        """
        self.views = self.stored("path_views", views_schema, dated_by="view_day")
        conversion_schema = """
            task_id bigint, step int, from_page bigint, to_page bigint,
            split_count bigint, from_views bigint, convert_rate double
        """
        self.published = self.stored("live_conversion", conversion_schema, self._add_up)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Return the incoming views, plus one row per session with all its ``days`` so far."""
        views = paths.page_views(parse_actions(stream), "date").withColumn(
            "view_day", epoch_seconds_to_date("ts")
        )
        session_days = views.groupBy("session_id").agg(
            expr("collect_set((view_day, date)) AS days")
        )
        return views.unionByName(session_days, allowMissingColumns=True)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # A stateful stream's SparkSession can't split or coalesce partitions, so use the job's own.
        batch_df = materialize(batch_df, self.spark)
        # The two row types are in separate files, which Parquet can skip by ts but not by an array.
        session_days = batch_df.filter("ts IS NULL").select("session_id", "days")
        incoming_views = (
            batch_df.filter("ts IS NOT NULL")
            .drop("days")
            .withColumn("batch_id", lit(batch_id))
        )
        aggregated_views = incoming_views.groupBy(
            incoming_views.drop("views").columns
        ).agg(*sums("views"))
        self.views.add(aggregated_views, batch_id)
        new_views = self.views.rows_of([batch_id])

        affected_days = days_of(self.views.folders_of(batch_id), "day")
        # Most stored sessions have ended. The continued ones are often few enough to broadcast.
        continued_sessions = materialize(
            self._continued(session_days, affected_days, batch_id)
        )
        previous_views = self._earlier(
            self._days_near(continued_sessions, affected_days), batch_id
        )
        neighboring_views = look_up(
            previous_views,
            continued_sessions.select("session_id"),
            "session_id",
            ["ts"],
            "semi",
        )
        sign_col = expr(f"explode(if(batch_id = {batch_id}, array(1), array(-1, 1)))")
        views = (
            materialize(neighboring_views)
            .unionByName(new_views)
            .withColumn("sign", sign_col)
        )
        signed_views = with_time_slice(views.drop("view_day", "batch_id"))
        deltas = reduce(
            DataFrame.union,
            (self._changes(signed_views, task_batch) for task_batch in self.batches),
        )
        self.published.add(self._add_up(deltas), batch_id)

    def _earlier(self, days: list[str], batch_id: int) -> DataFrame:
        return self.views.read(days).filter(col("batch_id") < batch_id)

    def _continued(
        self, session_days: DataFrame, affected_days: list[str], batch_id: int
    ) -> DataFrame:
        """Filter ``session_days`` to the sessions that have views from earlier batches.

        Any day outside ``affected_days`` implies such views, so only the affected days are scanned.
        """
        known_sessions = (
            self._earlier(affected_days, batch_id)
            .selectExpr("session_id AS known")
            .distinct()
        )
        return (
            session_days.join(known_sessions, expr("session_id = known"), "left")
            .filter(f"known IS NOT NULL OR {_has_other_day_sql(affected_days)}")
            .drop("known")
        )

    def _days_near(
        self, session_days: DataFrame, affected_days: list[str]
    ) -> list[str]:
        """Return the affected days and each session's adjacent active days in any task's range."""
        # One shuffle by session serves both the deduplication and the window.
        multi_day_sessions = session_days.filter(
            _has_other_day_sql(affected_days)
        ).repartition("session_id")
        exploded_days = multi_day_sessions.selectExpr("session_id", "inline(days)")
        neighbor_window = (
            Window.partitionBy("session_id", "tasks")
            .orderBy("view_day")
            .rowsBetween(-1, 1)
        )
        is_neighbor = bool_or(
            expr(build_in_predicate("string(view_day)", affected_days))
        ).over(neighbor_window)
        flagged_dfs = (
            task_batch.by_range(task_batch.scan(exploded_days))
            .drop("date")
            .distinct()
            .withColumn("near", is_neighbor)
            for task_batch in self.batches
        )
        neighboring_days = reduce(DataFrame.union, flagged_dfs).filter("near")
        return sorted({*affected_days, *days_of(neighboring_days, "view_day")})

    @staticmethod
    def _changes(signed_views: DataFrame, task_batch: TaskBatch) -> DataFrame:
        transitions = flows.range_moves(
            task_batch.scan(signed_views).drop("date"), task_batch, ["sign"]
        )
        counts = flows.step_counts(
            transitions.withColumn("moves", expr("sign * moves")), task_batch
        )
        return counts.union(flows.steps(task_batch).selectExpr(*flows.STEP, "0", "0"))

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return flows.with_rate(
            counts.groupBy(*flows.STEP).agg(*sums(*flows.STEP_COUNTS))
        )


def _has_other_day_sql(affected_days: list[str]) -> str:
    """Build a SQL predicate that is true if ``days`` contains a day outside ``affected_days``."""
    return f"exists(days, day -> NOT ({build_in_predicate('string(day.view_day)', affected_days)}))"


def stream_page_conversion(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the log into conversion rates for all page tasks, handling out-of-order events."""
    return PageConversion(spark, read_tasks(spark, source, "page"), output).replay(
        source
    )
