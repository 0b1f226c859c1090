"""Test task parsing and batching. The malformed JSON is synthetic test data."""

from shoptrail.operators.tasks import BATCH_SIZE, Task, collect_tasks
from shoptrail.plans import audiences
from shoptrail.sources import schemas
from tests.compare import rows_of
from tests.shops import make_action, make_arrow_table, make_task, write_source


def parse_task_rows(spark, rows) -> list[Task]:
    return collect_tasks(
        spark.createDataFrame(make_arrow_table("analysis_task", rows), schemas.TASKS)
    )


def test_casts_parameters_and_splits_lists(spark):
    row = make_task(
        1, endDate="2024-03-09", startAge=18, endAge="055", cities="b, a,,b", sex=""
    )
    assert parse_task_rows(spark, [row]) == [
        Task(
            1,
            "session",
            "2024-03-04",
            "2024-03-09",
            18,
            55,
            None,
            ["b", " a", "b"],
            task_status="new",
        )
    ]


def test_reports_first_validation_error(spark):
    cases = [
        (make_task(1, "product", startDate="soon"), "bad_type"),
        (make_task(2, startDate="", endDate="never"), "bad_start_date"),
        (make_task(3, endDate="2024-3-9", startAge="x"), "bad_end_date"),
        (make_task(4, "page", endAge="-1"), "bad_age"),
        (make_task(5, "page", targetPageFlow="1,,x"), "short_flow"),
        (
            make_task(6, "page", targetPageFlow="1,1", endDate=None, unknown="ignored"),
            None,
        ),
    ]
    tasks = parse_task_rows(spark, [row for row, _ in cases])
    assert [task.problem for task in tasks] == [
        expected_error for _, expected_error in cases
    ]


def test_reports_bad_json_unless_params_are_single_object_of_arrays(spark):
    valid_json = '{"startDate": ["2024-03-04"]}'
    payloads = [
        None,
        "",
        "null",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + valid_json,
        valid_json.replace('"', "'"),
    ]
    payloads += [
        valid_json[:-1] + suffix
        for suffix in (', "sex": "male"}', ', "sex": null}', ', "n": 3}')
    ]
    rows = [
        {"task_id": n, "task_type": "session", "task_param": payload}
        for n, payload in enumerate(payloads)
    ]
    results = {(task.problem, task.start_date) for task in parse_task_rows(spark, rows)}
    assert results == {("bad_json", None)}


def test_applies_per_task_filters_across_multiple_batches(spark, tmp_path):
    task_ids = range(BATCH_SIZE + 3)
    actions = [
        make_action(f"s{n}", n, user_id=1, search_keyword=f"it's {n}") for n in task_ids
    ]
    source = write_source(
        tmp_path,
        analysis_task=[make_task(n, keywords=f"it's {n}") for n in task_ids],
        user_visit_action=actions,
        user_info=[{"user_id": 1}],
    )
    selected_df = audiences.task_selected_sessions(spark, source).select(
        "task_id", "session_id"
    )
    assert set(rows_of(selected_df)) == {(n, f"s{n}") for n in task_ids}
