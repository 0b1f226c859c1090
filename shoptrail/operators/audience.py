"""Audience selection: the sessions in a task's date range that pass all of its filters."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, spark_partition_id

from shoptrail.functions.literals import build_in_predicate
from shoptrail.operators import sessions
from shoptrail.operators.actions import drop_nulls
from shoptrail.operators.skew import salted_left_join, look_up
from shoptrail.operators.tasks import Task, TaskBatch, apply_task_masks
from shoptrail.sources import schemas


def _optional_in_predicate(column: str, values: Collection | None) -> str:
    return "true" if values is None else build_in_predicate(column, values)


def _age_predicate(task: Task) -> str:
    if task.start_age is None or task.end_age is None:
        return "true"
    return f"age BETWEEN {task.start_age:d} AND {task.end_age:d}"


# Each filter builds a SQL predicate for a task. An unset filter matches every row; a set filter
# never matches null. A session passes an action filter if any of its actions does.
ACCOUNT_FILTERS = {
    "age": _age_predicate,
    "professionals": lambda task: _optional_in_predicate(
        "professional", task.professionals
    ),
    "cities": lambda task: _optional_in_predicate("city", task.cities),
    "sex": lambda task: _optional_in_predicate(
        "sex", None if task.sex is None else [task.sex]
    ),
}
ACTION_FILTERS = {
    "keywords": lambda task: _optional_in_predicate("search_keyword", task.keywords),
    "categories": lambda task: _optional_in_predicate(
        "click_category_id", task.category_ids
    ),
}
FILTERS = (*ACCOUNT_FILTERS, *ACTION_FILTERS)

DETAIL_COLUMNS = (
    "task_id",
    *(name for name in schemas.LOG.names if name not in ("date", "city_id")),
)


def build_candidate_sessions(actions: DataFrame, batch: TaskBatch) -> DataFrame:
    """Summarize sessions per date range, with a task bitmask for each of ``ACTION_FILTERS``."""
    masks = (
        bit_or(batch.mask(predicate)).alias(name)
        for name, predicate in ACTION_FILTERS.items()
    )
    partial_summaries = sessions.summarize(batch.scan(actions), *masks, by=["tasks"])
    if len(batch.ranges) == 1:
        return partial_summaries
    merged_masks = (bit_or(name).alias(name) for name in ACTION_FILTERS)
    return sessions.combine(
        batch.by_range(partial_summaries), *merged_masks, by=["tasks"]
    )


def select_sessions(
    actions: DataFrame,
    users: DataFrame,
    batch: TaskBatch,
    filters: Collection[str] = FILTERS,
) -> DataFrame:
    """Return one row per task and known-user session that passes the named filters.

    Sessions and accounts that match no task are filtered out before the join.
    """

    def build_account_predicate(task: Task) -> str:
        conditions = (
            predicate(task)
            for name, predicate in ACCOUNT_FILTERS.items()
            if name in filters
        )
        return " AND ".join(conditions) or "true"

    accounts = users.filter(batch.any(build_account_predicate)).select(
        "user_id", batch.mask(build_account_predicate).alias("fitting")
    )
    candidates = apply_task_masks(
        build_candidate_sessions(actions, batch),
        *sorted(ACTION_FILTERS.keys() & filters),
    )
    return batch.by_task(
        apply_task_masks(candidates.join(accounts, "user_id"), "fitting")
    ).select(
        "task_id", "session_id", "user_id", "start_time", "visit_length", "step_length"
    )


def compute_filter_attrition(
    actions: DataFrame, users: DataFrame, batch: TaskBatch
) -> DataFrame:
    """Count the sessions that pass each of a task's filters, individually and cumulatively."""
    masks = {
        "date_range": col("tasks"),
        "known_user": expr("if(has_account, tasks, 0)"),
        **{name: batch.mask(predicate) for name, predicate in ACCOUNT_FILTERS.items()},
        **{name: col(name) for name in ACTION_FILTERS},
    }
    accounts = users.withColumn("has_account", lit(True))
    session_masks = salted_left_join(
        build_candidate_sessions(actions, batch), accounts, "user_id", ["session_id"]
    ).select("tasks", *(mask.alias(name) for name, mask in masks.items()))
    counts, stages, cumulative_mask = [], [], "tasks"
    for stage, name in enumerate(masks, 1):
        cumulative_mask += f" & {name}"
        counts.append(expr(f"count_if(tasks & {name} != 0) AS alone_{stage}"))
        counts.append(expr(f"count_if({cumulative_mask} != 0) AS remaining_{stage}"))
        stages.append(f"{stage}, '{name}', alone_{stage}, remaining_{stage}")
    unpivot_sql = f"stack({len(stages)}, {', '.join(stages)})"
    return batch.complete(
        batch.by_task(session_masks).groupBy("task_id").agg(*counts)
    ).selectExpr(
        "task_id", f"{unpivot_sql} AS (stage, filter_name, passing_alone, remaining)"
    )


def build_session_task_masks(
    selected_sessions: DataFrame, batch: TaskBatch
) -> DataFrame:
    """Aggregate (task, session) pairs to one row per session, with the task bitmask ``choosing``.

    If the input has an ``origin`` column, the result has one row per session and origin.
    """
    task_mask = bit_or(batch.bit_of("task_id")).alias("choosing")
    return selected_sessions.groupBy("session_id", *_origin(selected_sessions)).agg(
        task_mask
    )


def rows_of(df: DataFrame, selected_sessions: DataFrame, batch: TaskBatch) -> DataFrame:
    """Restrict each row's ``tasks`` bitmask to the tasks that selected its session.

    The input must be pre-aggregated to a few rows per session to avoid a skewed join.
    """
    return apply_task_masks(
        df.join(build_session_task_masks(selected_sessions, batch), "session_id"),
        "choosing",
    )


def get_session_details(
    log: DataFrame, selected_sessions: DataFrame, batch: TaskBatch, few: bool = False
) -> DataFrame:
    """Return the raw in-range actions of each task's selected sessions as ``session_detail`` rows.

    Set ``few`` to use a broadcast join when the number of selected sessions is bounded.
    """
    in_range = drop_nulls(batch.scan(log), "session_id")
    session_masks = build_session_task_masks(selected_sessions, batch)
    if few:
        joined = in_range.join(broadcast(session_masks), "session_id")
    else:
        joined = look_up(
            in_range, session_masks, "session_id", ["action_time", spark_partition_id()]
        )
    return batch.by_task(apply_task_masks(joined, "choosing")).select(
        *DETAIL_COLUMNS, *_origin(selected_sessions)
    )


def _origin(df: DataFrame) -> list[str]:
    return ["origin"] if "origin" in df.columns else []
