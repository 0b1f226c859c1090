"""Ordered funnels: session progress through a task's flow, with and without intervening pages.

A *stage* is the number of flow pages that a session has visited in order. A regular session's path
is collected into one array and scanned from the start. A skewed session gets one array per time
slice, which is reduced to a small summary: the exit stage for every entry stage, the longest
contiguous match of a flow prefix, and the boundary pages, where a match may continue into another
slice. These summaries are then merged into the session's result.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from shoptrail.operators import paths
from shoptrail.operators.tasks import TaskBatch
from shoptrail.sources.tables import create_local_dataframe

# Sentinel for pages outside every flow; page ids in a flow are never negative.
_OFF_FLOW_PAGE = -1

_STAGE_SQL_TEMPLATE = (
    "aggregate(pages, {}, (stage, page) -> stage + int(page <=> get(flow, stage)))"
)
# A session may enter a slice at any stage, so compute the exit stage for each one.
_STAGE_TRANSITIONS_SQL = f"transform(sequence(0, size(flow)), start -> {_STAGE_SQL_TEMPLATE.format('start')})"
_BOUNDARY_PAGES_SQL = f"""
    if(size(pages) <= 2 * size(flow), pages, concat(
        slice(pages, 1, size(flow)), array({_OFF_FLOW_PAGE}L), slice(pages, -size(flow), size(flow))))
"""


def compute_ordered_funnel(actions: DataFrame, batch: TaskBatch) -> DataFrame:
    """Count the sessions reaching each stage of each task, overall and via consecutive pages."""
    flow_rows = ((task.task_id, task.target_page_flow) for task in batch.tasks)
    flows = create_local_dataframe(
        batch.spark, flow_rows, "task_id bigint, flow array<bigint>"
    )
    session_paths, slice_paths = map(batch.by_task, _build_sorted_paths(actions, batch))
    return (
        flows.join(
            _count_sessions_by_outcome(session_paths, slice_paths, flows),
            "task_id",
            "left",
        )
        .selectExpr("*", "posexplode(flow) AS (passed, page_id)")
        .groupBy("task_id", expr("passed + 1 AS stage"), "page_id")
        .agg(
            expr("sum(if(reached > passed, count, 0)) AS reached_sessions"),
            expr("sum(if(direct > passed, count, 0)) AS direct_sessions"),
        )
    )


def _build_sorted_paths(
    actions: DataFrame, batch: TaskBatch
) -> tuple[DataFrame, DataFrame]:
    """Build a sorted, bounded-length ``path`` per regular session and per slice of a skewed one.

    Pages outside the flows only serve to break a contiguous match, so all ids that sort between
    the same two flow pages are mapped to one id. Within a slice, duplicate views are capped at the
    length of the longest flow.
    """
    flows = [task.target_page_flow for task in batch.tasks]
    flow_pages = sorted({_OFF_FLOW_PAGE}.union(*flows), reverse=True)
    when_clauses = " ".join(
        f"WHEN page_id >= {page} THEN least(page_id, {page + 1})" for page in flow_pages
    )
    page_bucket = expr(
        f"CASE {when_clauses} WHEN page_id < {_OFF_FLOW_PAGE} THEN {_OFF_FLOW_PAGE} END"
    )
    max_flow_length = max(map(len, flows), default=1)
    actions_in_range = batch.scan(actions).withColumn("page_id", page_bucket)
    regular_views, skewed_views, _ = paths.split_skewed_sessions(
        actions_in_range, "tasks"
    )
    path_aggs = (
        expr("sort_array(collect_list(struct(ts, page_id, tasks))) AS path"),
        expr("bit_or(tasks) AS tasks"),
    )
    exploded_views = skewed_views.selectExpr(
        "*", f"explode(sequence(1, least(views, {max_flow_length})))"
    )
    return (
        regular_views.groupBy("session_id").agg(*path_aggs),
        exploded_views.groupBy("session_id", "slice").agg(*path_aggs),
    )


def _count_sessions_by_outcome(
    session_paths: DataFrame, slice_paths: DataFrame, flows: DataFrame
) -> DataFrame:
    """Count sessions by task and furthest stage, overall (``reached``) and strict (``direct``)."""
    regular_outcomes = _with_pages(session_paths, flows).selectExpr(
        "task_id",
        f"{_STAGE_SQL_TEMPLATE.format(0)} AS reached",
        f"{_contiguous_prefix_sql('pages')} AS direct",
    )
    skewed_outcomes = (
        _with_pages(slice_paths, flows)
        .selectExpr(
            "*",
            f"{_STAGE_TRANSITIONS_SQL} AS leads_to",
            f"{_BOUNDARY_PAGES_SQL} AS ends",
            f"{_contiguous_prefix_sql('pages')} AS run",
        )
        .groupBy("session_id", "task_id")
        .agg(
            expr("sort_array(collect_list(struct(slice, leads_to, ends))) AS pieces"),
            expr("max(run) AS run"),
        )
        .join(broadcast(flows), "task_id")
        .selectExpr(
            "task_id",
            "aggregate(pieces, 0, (stage, piece) -> piece.leads_to[stage]) AS reached",
            f"greatest(run, {_contiguous_prefix_sql('flatten(pieces.ends)')}) AS direct",
        )
    )
    return (
        regular_outcomes.union(skewed_outcomes)
        .groupBy("task_id", "reached", "direct")
        .count()
    )


def _with_pages(task_paths: DataFrame, flows: DataFrame) -> DataFrame:
    """Add the task's ``flow`` and the ``pages`` of ``path`` that fall within its date range."""
    pages = expr("filter(path, view -> view.tasks & tasks != 0).page_id")
    return task_paths.join(broadcast(flows), "task_id").withColumn("pages", pages)


def _contiguous_prefix_sql(pages_sql: str) -> str:
    """Build SQL for the length of the longest flow prefix that occurs contiguously in an array."""
    to_delimited_sql = "concat(',', array_join({}, ','), ',')".format
    contains_prefix_sql = f"contains(text, {to_delimited_sql('slice(flow, 1, stage)')})"
    prefix_length_sql = (
        f"size(filter(sequence(1, size(flow)), stage -> {contains_prefix_sql}))"
    )
    # Bind the string to a lambda argument so it is built once rather than once per stage.
    return f"transform(array({to_delimited_sql(pages_sql)}), text -> {prefix_length_sql})[0]"
