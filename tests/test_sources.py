"""Test reading inputs and storing results."""

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, lit

from shoptrail.plans import incremental, incremental_sql, ingest, ingest_sql
from shoptrail.sources import files, scratch
from shoptrail.sources.database import SETTING_PREFIX, Database
from shoptrail.sources.feed import FeedStore
from shoptrail.sources.loads import LoadTable
from shoptrail.sources.outputs import write_table
from shoptrail.sources.tables import (
    SchemaMismatch,
    register_in_catalog,
    read_log,
    read_table,
    read_users,
    create_local_dataframe,
)
from tests.compare import assert_matches_sql, largest_partition_share, rows_of
from tests.shops import LARGE_ID, make_action, write_source


def test_schema_mismatch_reports_missing_and_mistyped_columns(spark, odd, tmp_path):
    invalid_df = read_log(spark, odd).drop("city_id").withColumn("page_id", lit("1"))
    invalid_df.write.parquet(str(tmp_path / "user_visit_action.parquet"))
    with pytest.raises(
        SchemaMismatch, match="page_id is string, not bigint.*city_id is missing"
    ):
        ingest.register_input_tables(spark, str(tmp_path))


def test_registered_tables_can_be_queried_by_name(spark, odd):
    ingest.register_input_tables(spark, odd)
    assert rows_of(spark.sql("SELECT * FROM user_info")) == rows_of(
        read_users(spark, odd)
    )


def test_reads_tables_from_catalog(spark, odd):
    spark.sql("CREATE DATABASE shop")
    read_log(spark, odd).write.saveAsTable("shop.user_visit_action")
    assert rows_of(read_log(spark, "catalog:shop")) == rows_of(read_log(spark, odd))


def test_date_partitioned_log_passes_validation_and_keeps_string_dates(spark, tmp_path):
    log_df = read_log(
        spark, write_source(tmp_path / "flat", user_visit_action=[make_action("s", 1)])
    )
    log_df.write.parquet(
        str(tmp_path / "user_visit_action.parquet"), partitionBy="date"
    )
    partitioned_df = read_table(spark, str(tmp_path), "user_visit_action", check=True)
    assert rows_of(partitioned_df) == rows_of(log_df)
    catalog_source = register_in_catalog(
        spark, str(tmp_path), ["user_visit_action"], "filed"
    )
    assert rows_of(read_log(spark, catalog_source)) == rows_of(log_df)
    with pytest.raises(ValueError, match="exists already"):
        register_in_catalog(
            spark, str(tmp_path / "flat"), ["user_visit_action"], "filed"
        )


def test_cluster_requires_explicit_checkpoint_dir_and_database():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(sparkContext=mock_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(mock_spark)
    with pytest.raises(ValueError, match="name a database"):
        Database.embedded(mock_spark)


def test_materialize_writes_to_checkpoint_dir(spark):
    [path] = scratch.materialize(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_short_lived_cleans_up_only_data_materialized_in_scope(spark):
    outer_df = scratch.materialize(spark.range(3))
    with pytest.raises(OSError), scratch.short_lived(spark):
        scoped_files = scratch.materialize(outer_df).inputFiles()
        raise OSError("the job failed")
    assert scoped_files and not any(files.exists(spark, path) for path in scoped_files)
    assert outer_df.count() == 3


def test_self_contained_operator_cleans_up_intermediate_files(spark):
    intermediate_files = []

    @scratch.self_contained
    def duplicate_rows(df):
        intermediate_files.extend(
            (materialized_df := scratch.materialize(df)).inputFiles()
        )
        return materialized_df.union(materialized_df)

    assert duplicate_rows(spark.range(3)).count() == 6
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )


def test_normalize_actions_partitions_by_date_and_is_idempotent(spark, odd, tmp_path):
    for _ in range(2):
        normalized_df = ingest.normalize_actions(spark, odd, str(tmp_path))
    parquet_df = spark.read.parquet(str(tmp_path / "typed_actions"))
    assert normalized_df.count() == parquet_df.count() == read_log(spark, odd).count()
    partition_dirs = {file.parent for file in tmp_path.rglob("*.parquet")}
    assert len(partition_dirs) == normalized_df.select("action_date").distinct().count()


def test_overwrite_replaces_table_and_archives_previous_version(spark, tmp_path):
    for size in (3, 2):
        write_table(spark.range(size), str(tmp_path / "numbers"))
    [archived_path] = tmp_path.glob("_superseded/*")
    assert rows_of(spark.read.parquet(str(tmp_path / "numbers"))) == [(0,), (1,)]
    assert spark.read.parquet(str(archived_path)).count() == 3 and not list(
        tmp_path.glob("_staging/*")
    )


def test_detail_rows_use_partitioned_jdbc_read(spark):
    df = spark.range(4000).selectExpr("1L AS task_id", "'top' AS origin")
    assert (
        largest_partition_share(
            Database.embedded(spark).replace("copies", df, [1], ["top"])
        )
        < 0.1
    )


def test_credentials_apply_only_to_configured_database(spark):
    session = spark.newSession()
    # The URL and password are dummy test values.
    session.conf.set(f"{SETTING_PREFIX}url", "jdbc:mysql://db.example/shop")
    session.conf.set(f"{SETTING_PREFIX}password", "made-up")
    assert Database(session).options["password"] == "made-up"
    assert (
        "password" not in Database(session, "jdbc:mysql://other.example/shop").options
    )


def test_invalid_rows_are_quarantined_unchanged_with_reasons(spark, tmp_path):
    # The invalid values are synthetic test data.
    actions = [
        make_action("s", 1),
        make_action("", 2, pay_product_ids="1,"),
        make_action("s", 3, action_time="noon"),
    ]
    source = write_source(tmp_path, user_visit_action=actions)
    ingest.action_quality_report(spark, source, source)
    quarantine_df = spark.read.parquet(f"{source}/action_quarantine")
    assert rows_of(quarantine_df.select("session_id", "action_time", "reasons")) == [
        ("", "2024-03-04 0:00:02", ["no_session", "bad_list"]),
        ("s", "noon", ["bad_time"]),
    ]


def test_feed_reload_appends_only_missing_messages(spark, odd, tmp_path):
    store = FeedStore(spark, str(tmp_path))
    feed_df = read_table(spark, odd, "action_feed")
    store.load(feed_df.filter(col("message_id") > LARGE_ID - 80))
    for _ in range(2):
        loaded_df = ingest.load_action_feed(spark, odd, str(tmp_path))
    assert_matches_sql(loaded_df, odd, ingest_sql.PARSED_FEED)
    rejected_df = store.quarantine().select(feed_df.columns)
    assert not rejected_df.isEmpty() and rejected_df.exceptAll(feed_df).isEmpty()


def test_database_round_trips_values_and_writes_atomically(spark):
    database = Database.embedded(spark)
    schema = "task_id bigint, note string, n bigint"
    rows = [
        (1, "火锅 😀", LARGE_ID),
        (1, None, None),
        (1, None, None),
        (2, "", -LARGE_ID),
    ]
    database.replace("notes", create_local_dataframe(spark, rows, schema), [1, 2])
    wrong_schema_df = create_local_dataframe(
        spark, [(1, 0)], "task_id bigint, other bigint"
    )
    with pytest.raises(Py4JJavaError):
        database.replace("notes", wrong_schema_df, [1])
    assert sorted(rows_of(database.read("notes")), key=repr) == sorted(rows, key=repr)
    database.replace("notes", create_local_dataframe(spark, [], schema), [1])
    assert rows_of(database.read("notes")) == rows[-1:]


def test_restages_rows_when_task_retry_inserts_duplicates(spark, monkeypatch):
    database = Database.embedded(spark)
    original_append = Database.append

    def append_twice(self, table, df):
        monkeypatch.undo()
        original_append(self, table, df.union(df))

    monkeypatch.setattr(Database, "append", append_twice)
    stored_df = database.replace(
        "notes", create_local_dataframe(spark, [(1,), (1,)], "task_id bigint"), [1]
    )
    assert rows_of(stored_df) == [(1,), (1,)]


def test_merge_updates_only_affected_day_partitions(spark, tmp_path):
    def make_load(name, *rows):
        return read_log(spark, write_source(tmp_path / name, user_visit_action=rows))

    daily_counts = incremental.DailyCategoryCounts(spark, str(tmp_path))
    first_click = make_action("s", 1, click_category_id=7)
    next_day_click = make_action("s", 90_000, click_category_id=7)
    daily_counts.merge(make_load("first", first_click, next_day_click), "first")
    files_before = set(tmp_path.rglob("day=*/*.parquet"))
    for _ in range(2):
        daily_counts.merge(
            make_load("late", {**first_click, "date": "2024-03-07"}), "late"
        )
    changed_files = files_before ^ set(tmp_path.rglob("day=*/*.parquet"))
    assert [file.parent.name for file in changed_files] == ["day=2024-03-04"]
    counts_df = daily_counts.table.read().selectExpr(
        "day(action_day)", "click_count", "late_count"
    )
    assert rows_of(counts_df) == [(4, 2, 1), (5, 1, 0)]


parametrize_backfill_jobs = pytest.mark.parametrize(
    ("job", "sql"),
    [
        (incremental.session_summary_upsert, incremental_sql.SESSION_SUMMARIES),
        (incremental.category_daily_restatement, incremental_sql.CATEGORY_DAYS),
    ],
    ids=["sessions", "categories"],
)


@parametrize_backfill_jobs
def test_merge_resumes_after_failure_before_commit(
    spark, odd, tmp_path, monkeypatch, job, sql
):
    original_write = LoadTable._write

    def fail_on_second_load(table, df, path):
        if "/loads/2-" in path:
            no_marker_options = {
                "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
            }
            df.write.options(**no_marker_options).parquet(path)
            raise OSError("the cluster went away")
        original_write(table, df, path)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(LoadTable, "_write", fail_on_second_load)
        job(spark, odd, str(tmp_path))
    assert_matches_sql(job(spark, odd, str(tmp_path)), odd, sql)
    with pytest.raises(ValueError, match="may overlap"):
        job(spark, odd, str(tmp_path), loads=2)


@parametrize_backfill_jobs
def test_rejects_log_with_rows_added_since_backfill(spark, tmp_path, job, sql):
    actions = [make_action("s", day * 86_400, click_category_id=1) for day in range(27)]
    source = write_source(tmp_path, user_visit_action=actions)
    assert_matches_sql(job(spark, source, source), source, sql)
    for new_action in (
        make_action("next day", 27 * 86_400),
        make_action("late", 5, date="2024-03-06"),
    ):
        write_source(tmp_path, user_visit_action=[*actions, new_action])
        with pytest.raises(ValueError, match="the log has changed"):
            job(spark, source, source)


def test_session_summaries_are_independent_of_load_order(spark, odd, tmp_path):
    summaries = incremental.SessionSummaries(spark, str(tmp_path))
    for load_id, load_df in reversed(
        incremental.split_into_loads(read_log(spark, odd), 4).items()
    ):
        summaries.merge(load_df, load_id)
    assert_matches_sql(summaries.table.read(), odd, incremental_sql.SESSION_SUMMARIES)


def test_compaction_preserves_rows_and_committed_load_ids(spark, tmp_path):
    table = LoadTable(
        spark, str(tmp_path), "id bigint", lambda df: df.selectExpr("sum(id) id")
    )
    for load_id in (1, 2, 2, 3, 1):
        table.add(spark.range(load_id, load_id + 1), load_id)
        if load_id == 2:
            snapshot_df = table.read()
            table.compact()
    assert (rows_of(snapshot_df), rows_of(table.read())) == ([(3,)], [(6,)])
    assert table.loads() == {"1", "2", "3"}
    assert not any("/loads/1/" in path for path in table.read().inputFiles())


def test_load_written_by_two_runs_is_counted_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(LoadTable, "holds", lambda table, load_id: False)
    table = LoadTable(spark, str(tmp_path), "id bigint")
    for _ in range(2):
        table.add(spark.range(3), "same")
    assert table.read().count() == 3


def test_marker_file_is_never_overwritten(spark, tmp_path):
    marker_path = str(tmp_path / "marker")
    assert [
        files.create_atomically(spark, marker_path, text) for text in ("火锅", "other")
    ] == [True, False]
    assert files.read(spark, marker_path) == "火锅"
