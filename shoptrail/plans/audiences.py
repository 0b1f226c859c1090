"""Diagnostic reports on session tasks: their audiences and intermediate metrics.

These jobs write no output tables. Use them to investigate a small audience or a category's rank.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import audience, interests, sampling, sessions
from shoptrail.operators.tasks import TaskBatch, decode_tasks
from shoptrail.plans.inputs import run_for_tasks, read_actions, read_task_table
from shoptrail.plans.session_tasks import SAMPLE_SIZE
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_log, read_users


def _run_on_audiences(
    spark: SparkSession,
    source: str,
    job: Callable[[DataFrame, DataFrame, TaskBatch], DataFrame],
    filters: Collection[str] = audience.FILTERS,
) -> DataFrame:
    """Run ``job(actions, selected sessions, batch)`` per session task batch and combine results."""
    actions = read_actions(spark, source)
    users = read_users(spark, source)

    def run_batch(batch: TaskBatch) -> DataFrame:
        return job(
            actions, audience.select_sessions(actions, users, batch, filters), batch
        )

    return run_for_tasks(spark, source, "session", run_batch)


def _select_sessions(
    spark: SparkSession, source: str, filters: Collection[str]
) -> DataFrame:
    return _run_on_audiences(
        spark, source, lambda actions, selected, batch: selected, filters
    )


def task_params(spark: SparkSession, source: str) -> DataFrame:
    """Parse each task's JSON parameters and report its first validation error, if any."""
    return decode_tasks(read_task_table(spark, source)).drop("task_type", "task_status")


def action_scan_date_range(spark: SparkSession, source: str) -> DataFrame:
    """List the raw actions in each runnable task's date range."""
    log = read_log(spark, source)
    in_range = run_for_tasks(
        spark, source, None, lambda batch: batch.by_task(batch.scan(log))
    )
    return in_range.select("task_id", *log.columns)


def task_selected_sessions(spark: SparkSession, source: str) -> DataFrame:
    """List each session task's audience: the sessions that pass all of its filters."""
    return _select_sessions(spark, source, audience.FILTERS)


def filter_age_range(spark: SparkSession, source: str) -> DataFrame:
    """List each session task's audience using only its age range filter."""
    return _select_sessions(spark, source, ["age"])


def filter_professionals(spark: SparkSession, source: str) -> DataFrame:
    """List each session task's audience using only its profession filter."""
    return _select_sessions(spark, source, ["professionals"])


def filter_cities(spark: SparkSession, source: str) -> DataFrame:
    """List each session task's audience using only its home city filter."""
    return _select_sessions(spark, source, ["cities"])


def filter_sex(spark: SparkSession, source: str) -> DataFrame:
    """List each session task's audience using only its sex filter."""
    return _select_sessions(spark, source, ["sex"])


def filter_keywords(spark: SparkSession, source: str) -> DataFrame:
    """List each session task's audience using only its search keyword filter."""
    return _select_sessions(spark, source, ["keywords"])


def filter_click_categories(spark: SparkSession, source: str) -> DataFrame:
    """List each session task's audience using only its clicked category filter."""
    return _select_sessions(spark, source, ["categories"])


def task_filter_attrition(spark: SparkSession, source: str) -> DataFrame:
    """Count the sessions passing each filter per session task, individually and cumulatively."""
    actions = read_actions(spark, source)
    users = read_users(spark, source)
    return run_for_tasks(
        spark,
        source,
        "session",
        lambda batch: audience.compute_filter_attrition(actions, users, batch),
    )


def filtered_session_actions(spark: SparkSession, source: str) -> DataFrame:
    """List all raw in-range actions of each session task's audience, for further analysis."""
    log = read_log(spark, source)

    def job(actions: DataFrame, selected: DataFrame, batch: TaskBatch) -> DataFrame:
        return audience.get_session_details(log, materialize(selected), batch)

    return _run_on_audiences(spark, source, job)


def session_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Count each session task's selected sessions, in total and per duration and depth bucket."""
    return _run_on_audiences(
        spark,
        source,
        lambda actions, selected, batch: batch.complete(
            sessions.compute_histogram(selected, ["task_id"])
        ),
    )


def sample_quotas(spark: SparkSession, source: str) -> DataFrame:
    """Return the session count and sample quota per session task and start hour."""
    return sampling.hourly_quotas(
        task_selected_sessions(spark, source), SAMPLE_SIZE, ["task_id"]
    )


def sampled_session_details(spark: SparkSession, source: str) -> DataFrame:
    """List the raw in-range actions of each session task's sampled sessions."""
    log = read_log(spark, source)

    def job(actions: DataFrame, selected: DataFrame, batch: TaskBatch) -> DataFrame:
        sampled = sampling.draw(materialize(selected), SAMPLE_SIZE, ["task_id"])
        return audience.get_session_details(log, sampled, batch, few=True)

    return _run_on_audiences(spark, source, job)


def category_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count clicks, orders and payments per category for each task's audience."""
    return _run_on_audiences(spark, source, interests.counts)


def top_category_session_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Count clicks per selected session on each of its task's top ten categories."""
    return _run_on_audiences(spark, source, interests.top_clicks)


def task_category_lift(spark: SparkSession, source: str) -> DataFrame:
    """Compute category click lift for each task's audience over all sessions in its date range."""
    return _run_on_audiences(spark, source, interests.lift)
