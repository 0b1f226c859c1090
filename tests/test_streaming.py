"""Streaming jobs should recover from any interruption and handle arbitrarily late data."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from shoptrail.operators.tasks import Task
from shoptrail.sources import schemas
from shoptrail.sources.loads import LoadTable
from shoptrail.streaming import conversion, runner
from shoptrail.streaming.activity import MinuteActivity
from shoptrail.streaming.conversion import PageConversion
from shoptrail.streaming.orders import UnpaidOrders
from shoptrail.streaming.runner import StreamJob, read_file_stream
from shoptrail.streaming.sessions import SessionHistogram, SessionRollup, UserVisits
from tests.compare import rows_of
from tests.shops import START, make_action, make_arrow_table, write_source

SECONDS_PER_DAY = 86_400


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes rows to a new input file, runs a job and returns its result."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_batch(job: StreamJob, *rows: dict):
        filename = f"{len(list(input_dir.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table("user_visit_action", rows), input_dir / filename
        )
        job.start(
            read_file_stream(spark, str(input_dir), "user_visit_action")
        ).awaitTermination()
        return job.result()

    return run_batch


def test_late_action_merges_two_visits_across_midnight(spark, deliver):
    job = UserVisits(spark)
    visits_df = deliver(
        job,
        make_action("a", SECONDS_PER_DAY - 1810, user_id=1),
        make_action("b", SECONDS_PER_DAY + 1790, user_id=1),
    )
    assert visits_df.count() == 2
    start, end = (
        START + timedelta(seconds=offset)
        for offset in (SECONDS_PER_DAY - 1810, SECONDS_PER_DAY + 1790)
    )
    assert rows_of(deliver(job, make_action("c", SECONDS_PER_DAY - 10, user_id=1))) == [
        (1, start, end, 3, 0)
    ]


def test_payment_matches_order_regardless_of_arrival_order(spark, deliver):
    job = UnpaidOrders(spark)
    deliver(job, make_action("s", SECONDS_PER_DAY + 5, user_id=1, pay_product_ids="1"))
    unpaid_df = deliver(
        job, make_action("s", SECONDS_PER_DAY - 5, user_id=1, order_product_ids="1,2,3")
    )
    assert rows_of(unpaid_df.select("product_id")) == [(2,), (3,)]
    payment_at_deadline = make_action(
        "s", SECONDS_PER_DAY + 1795, user_id=1, pay_product_ids="2"
    )
    payment_after_deadline = make_action(
        "s", SECONDS_PER_DAY + 1796, user_id=1, pay_product_ids="3"
    )
    assert rows_of(
        deliver(job, payment_at_deadline, payment_after_deadline).select("product_id")
    ) == [(3,)]


def test_late_view_splits_existing_transition(spark, deliver):
    job = PageConversion(
        spark, [Task(1, "page", "2024-03-04", target_page_flow=[1, 3, 2, 3])]
    )

    def ingest_and_count(*rows):
        return [
            count
            for _, count in rows_of(deliver(job, *rows).select("step", "split_count"))
        ]

    assert ingest_and_count(
        make_action("s", 5, page_id=1), make_action("s", 4 * SECONDS_PER_DAY, page_id=3)
    ) == [1, 0, 0]
    assert ingest_and_count(make_action("s", 2 * SECONDS_PER_DAY, page_id=2)) == [
        0,
        0,
        1,
    ]


def test_batch_cleans_up_intermediate_data(spark, deliver, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("shoptrail/*"))
    job = UnpaidOrders(spark, str(tmp_path / "output"))
    assert (
        deliver(job, make_action("s", 0, user_id=1, order_product_ids="1")).count() == 1
    )
    assert set(checkpoint_dir.glob("shoptrail/*")) == paths_before


def with_one_user(spark) -> SessionHistogram:
    users = make_arrow_table("user_info", [{"user_id": 1}])
    return SessionHistogram(spark, spark.createDataFrame(users, schemas.USERS))


def with_one_flow(spark) -> PageConversion:
    return PageConversion(
        spark, [Task(1, "page", "2024-03-04", target_page_flow=[1, 1])]
    )


@pytest.mark.parametrize(
    "make_job", [SessionRollup, UserVisits, with_one_user, with_one_flow]
)
def test_small_batch_does_not_scan_or_rewrite_full_history(
    spark, deliver, monkeypatch, make_job
):
    def make_view(session_id, day):
        return make_action(session_id, day * SECONDS_PER_DAY, user_id=1, page_id=1)

    job, io_row_counts = make_job(spark), []
    deliver(
        job,
        *(
            make_view(session_id, day)
            for day in range(100)
            for session_id in ("robot", f"s{day}")
        ),
    )
    deliver(job, make_view("robot", 100))
    original_scan = LoadTable._scan
    original_write = LoadTable._write
    monkeypatch.setattr(
        LoadTable,
        "_scan",
        lambda *args: io_row_counts.append(original_scan(*args).count())
        or original_scan(*args),
    )
    monkeypatch.setattr(
        LoadTable,
        "_write",
        lambda *args: io_row_counts.append(args[1].count()) or original_write(*args),
    )
    monkeypatch.setattr(job, "result", lambda: None)
    deliver(job, make_view("robot", 101), make_view("new", 101))
    assert 0 < sum(io_row_counts) < 25


@pytest.mark.parametrize("file_count", [1, 4])
def test_repeated_replay_ingests_new_and_late_rows_and_rejects_deletions(
    spark, tmp_path, file_count
):
    table_dir = tmp_path / "user_visit_action.parquet"
    table_dir.mkdir()

    def replay_and_count(rows):
        for n in range(file_count):
            pq.write_table(
                make_arrow_table(table_dir.stem, rows[n::file_count]),
                table_dir / f"{n}.parquet",
            )
        activity_df = MinuteActivity(spark, str(tmp_path / "output")).replay(
            str(tmp_path), batches=1
        )
        return [
            count
            for _, count in rows_of(activity_df.select("minute_key", "action_count"))
        ]

    actions = [make_action("s", day * SECONDS_PER_DAY) for day in range(4)]
    assert replay_and_count(actions) == replay_and_count(actions) == [1, 1, 1, 1]
    assert replay_and_count(
        [*actions, actions[0], make_action("s", 4 * SECONDS_PER_DAY)]
    ) == [2, 1, 1, 1, 1]
    with pytest.raises(ValueError, match="has changed"):
        replay_and_count(actions)


def test_looks_up_stored_views_only_for_continuing_sessions(
    spark, deliver, monkeypatch
):
    job = with_one_flow(spark)
    lookup_keys = []
    original_look_up = conversion.look_up
    deliver(
        job, make_action("over", 0, page_id=1), make_action("goes on", 0, page_id=1)
    )
    monkeypatch.setattr(
        conversion,
        "look_up",
        lambda *args: lookup_keys.extend(rows_of(args[1])) or original_look_up(*args),
    )
    rates_df = deliver(
        job, make_action("goes on", 9, page_id=1), make_action("new", 9, page_id=1)
    )
    assert rows_of(rates_df.select("split_count", "from_views")) == [(1, 4)]
    assert lookup_keys == [("goes on",)]


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows read by a DataFrame's Parquet scans after data skipping."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    total = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName().startswith("Scan parquet"):
            leaf.executeColumnar().count()
            total += leaf.metrics().apply("numOutputRows").value()
    return total


def test_batch_finds_affected_days_and_continuing_sessions_without_rescanning_views(
    spark, deliver, monkeypatch
):
    def make_visit(day):
        return [
            make_action("s", day * SECONDS_PER_DAY + offset, page_id=1)
            for offset in range(500)
        ]

    def track_scans(func):
        return lambda df, *args: scanned_row_counts.append(
            count_scanned_rows(df)
        ) or func(df, *args)

    job, scanned_row_counts = with_one_flow(spark), []
    deliver(job, *make_visit(0))
    monkeypatch.setattr(conversion, "days_of", track_scans(conversion.days_of))
    monkeypatch.setattr(conversion, "materialize", track_scans(conversion.materialize))
    assert rows_of(
        deliver(job, *make_visit(1)).select("split_count", "from_views")
    ) == [(999, 1000)]
    # The previous day must be scanned once to recompute its counts.
    assert 500 <= sum(scanned_row_counts) < 510


def test_conversion_rates_skip_invalid_rows_and_count_duplicates_across_batches(
    spark, deliver
):
    job = with_one_flow(spark)
    view = make_action("s", 0, page_id=1)
    # Synthetic invalid rows, none of which belongs to a page path.
    invalid_fields = [
        ("session_id", None),
        ("session_id", ""),
        ("page_id", None),
        ("action_time", "noon"),
    ]
    invalid_rows = [{}, *({**view, name: value} for name, value in invalid_fields)]

    def ingest_and_count(*rows):
        return rows_of(deliver(job, *rows).select("split_count", "from_views"))

    assert ingest_and_count(*invalid_rows) == [(0, 0)]
    assert ingest_and_count(
        view,
        view,
        make_action("s", SECONDS_PER_DAY, page_id=2, date=None),
        *invalid_rows,
    ) == [(1, 2)]
    assert ingest_and_count() == [(1, 2)]
    assert ingest_and_count(view) == [(2, 3)]
    assert ingest_and_count(make_action("s", 2 * SECONDS_PER_DAY, page_id=1)) == [
        (3, 4)
    ]


def test_replay_respects_max_rows_per_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "_MOST_FILE_ROWS", 5)
    source = write_source(
        tmp_path / "shop", user_visit_action=[make_action("s", 0)] * 60
    )
    activity_df = MinuteActivity(spark, str(tmp_path)).replay(source, batches=1)
    assert rows_of(activity_df.select("action_count")) == [(60,)]
    assert len(list(tmp_path.glob("replay/*/*/*.parquet"))) == 12
