"""Tests for exact deduplication against reference SQL and across batches and Spark sessions."""

import re

from pyspark.sql.functions import spark_partition_id

from shoptrail.llm import jobs, jobs_sql
from shoptrail.llm.digest_index import DigestIndex
from shoptrail.sources.tables import open_table
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpora import make_documents_df, query_duckdb


def test_job_matches_reference_sql(spark, medium):
    expected = query_duckdb(
        jobs_sql.EXACT_COPIES, documents=open_table(spark, medium, "documents")
    )
    assert_same_rows(rows_of(jobs.group_exact_copies(spark, medium)), expected)


def test_edge_cases_match_sql_and_deduplicate_by_text(
    unmerged, odd_documents, tmp_path
):
    index = DigestIndex(unmerged, str(tmp_path / "it's an index"))
    expected = query_duckdb(
        jobs_sql.EXACT_COPIES, documents=odd_documents.select("doc_id", "text")
    )
    assert_same_rows(rows_of(index.add(odd_documents)), expected)
    expected_df = odd_documents.where(
        "doc_id IS NULL OR doc_id NOT IN (1, -9)"
    ).distinct()
    assert rows_of(index.drop_copies(odd_documents)) == rows_of(expected_df)


def test_empty_batch_returns_no_rows(spark, no_documents, tmp_path):
    assert DigestIndex(spark, str(tmp_path)).drop_copies(no_documents).isEmpty()


def test_add_from_new_session_is_incremental_and_idempotent(spark, tmp_path):
    initial_index = DigestIndex(spark, str(tmp_path / "index"), buckets=3)
    initial_index.add(make_documents_df(spark, [(1, "old"), (2, "old")]))
    new_session = spark.newSession()
    index = DigestIndex(new_session, str(tmp_path / "index"), buckets=7)
    for _ in range(2):
        result_df = index.add(make_documents_df(new_session, [(8, "old"), (9, "Old")]))
        assert [row[:4] for row in rows_of(result_df)] == [
            (8, 2, 1, False),
            (9, 9, 1, True),
        ]
    assert (index.buckets, index.entries().count()) == (3, 2)
    assert rows_of(index.copy_to(str(tmp_path / "copy"), 1).entries()) == rows_of(
        index.entries()
    )
    assert len(list(tmp_path.glob("copy/*.parquet"))) == 1


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    unmatched_df = index.unknown(
        spark.range(9).selectExpr("sha2(string(id), 256) AS text_sha256")
    )
    plan = unmatched_df._jdf.queryExecution().executedPlan().toString()
    assert re.search("SortMergeJoin .* LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_skewed_text_is_spread_across_partitions_without_python_udfs(
    unmerged, tmp_path
):
    session = unmerged.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    documents_df = session.range(30_000).selectExpr(
        "id AS doc_id", "string(least(id, 9999)) AS text"
    )
    result_df = DigestIndex(session, str(tmp_path), buckets=4).add(documents_df)
    partition_sizes = [
        size for _, size in result_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 5000
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
