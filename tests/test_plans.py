"""Test the query plan and partitioning properties needed to scale to large logs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shoptrail.operators import audience, paths, sketches
from shoptrail.operators.actions import parse_actions
from shoptrail.operators.tasks import Task, TaskBatch
from shoptrail.plans import page_reports
from shoptrail.plans.inputs import read_actions
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_log, read_users
from tests.compare import largest_partition_share
from tests.shops import make_action, write_source

ONE_WEEK_TASK = Task(
    1, "session", "2024-03-04", "2024-03-10", start_age=18, end_age=35, sex="female"
)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_task_pushes_down_filters_and_shuffles_log_once(cluster, small):
    selected_df = audience.select_sessions(
        read_actions(cluster, small),
        read_users(cluster, small),
        TaskBatch(cluster, [ONE_WEEK_TASK]),
    )
    plan = get_executed_plan(selected_df)
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[.*?\]", plan))
    for predicate in (
        "LessThanOrEqual(date,2024-03-10)",
        "EqualTo(sex,female)",
        "OrEqual(age,18)",
    ):
        assert predicate in pushed_filters
    assert len(re.findall(r"hashpartitioning\([^)]*session_id", plan)) == 1
    assert "Broadcast" not in plan and "page_id" not in plan


def test_task_prunes_partitions_outside_date_range(cluster, tmp_path):
    rows = [make_action("s", day * 86_400) for day in range(20)]
    log_df = read_log(cluster, write_source(tmp_path / "flat", user_visit_action=rows))
    log_df.write.parquet(
        str(tmp_path / "user_visit_action.parquet"), partitionBy="date"
    )
    in_range_df = TaskBatch(cluster, [ONE_WEEK_TASK]).scan(
        read_actions(cluster, str(tmp_path))
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*2024-03-04[^]]*2024-03-10",
        get_executed_plan(in_range_df),
    )
    assert in_range_df.count() == 7


def test_page_transitions_scan_log_once(cluster, small):
    transitions_df = page_reports.page_transitions(cluster, small)
    transitions_df.collect()
    final_plan = get_executed_plan(transitions_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("user_visit_action.parquet") == 1


def test_category_overlap_tile_count_scales_with_category_count(cluster):
    clicks_df = cluster.range(200).selectExpr(
        "id AS click_category_id", "id % 7 AS user_id"
    )
    assert largest_partition_share(sketches.estimate_category_overlap(clicks_df)) < 0.08


@pytest.mark.parametrize("second", ["id * 7", "0"], ids=["robot", "copies"])
def test_hot_session_does_not_cause_partition_skew(cluster, small, second):
    columns = {
        "session_id": "if(id % 3 = 0, 'busy', string(id div 15))",
        "action_time": f"string(timestamp_seconds(if(id % 3 = 0, {second}, id)))",
        "page_id": "id % 3",
    }
    synthetic_df = cluster.range(300_000).select(
        *(expr(v).alias(k) for k, v in columns.items())
    )
    log_df = read_log(cluster, small).unionByName(
        synthetic_df, allowMissingColumns=True
    )
    transitions_df = paths.moves(paths.get_sliced_views(parse_actions(log_df)))
    assert largest_partition_share(transitions_df) < 0.1


def test_all_long_sessions_are_sliced_regardless_of_session_count(cluster):
    views_df = cluster.range(240_000).selectExpr(
        "string(id % 12000) AS session_id", "id div 12000 * 1800 AS ts", "1L AS page_id"
    )
    assert (
        paths.get_sliced_views(views_df)
        .groupBy("session_id", "slice")
        .count()
        .filter("count > 2")
        .isEmpty()
    )
