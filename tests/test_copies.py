"""Tests that duplicate detection keeps the rows per task bounded as the log grows."""

import pytest

from shoptrail.operators import quality, skew
from shoptrail.sources.tables import read_log, read_products, read_users
from tests.compare import largest_partition_share, rows_of
from tests.shops import make_action, write_source


@pytest.fixture
def shop(tmp_path, monkeypatch):
    """Write a synthetic log sized for 30 tasks; a third is one action duplicated over two dates."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 300)
    duplicate_rows = [
        make_action(None, 0),
        make_action(None, 0, date="2024-03-05"),
    ] * 1500
    unique_rows = [make_action(f"s{i}", i) for i in range(6000)]
    return write_source(tmp_path, user_visit_action=duplicate_rows + unique_rows)


def test_deduplication_parallelism_scales_with_row_count(spark, shop):
    deduplicated_df = quality.deduplicate(read_log(spark, shop))
    counts_df = deduplicated_df.groupBy("date", "copies").count()
    assert rows_of(counts_df) == [("2024-03-04", 1, 6000), ("2024-03-04", 3000, 1)]
    assert largest_partition_share(deduplicated_df) < 0.05


def test_duplicates_are_pre_aggregated_before_repartitioning(spark, shop):
    repartitioned_df = skew.repartition_for_grouping(
        read_log(spark, shop), ["session_id", "action_time"]
    )
    assert (
        repartitioned_df.count() == 6002
        and largest_partition_share(repartitioned_df) < 0.05
    )


def test_daily_defects_count_duplicates_with_parallelism_scaled_to_row_count(
    cluster, shop
):
    tables = (read(cluster, shop) for read in (read_log, read_users, read_products))
    report_df = quality.count_daily_defects(*tables).select(
        "row_count", "no_session", "extra_copies"
    )
    assert (
        ", 30), REPARTITION_BY_NUM"
        in report_df._jdf.queryExecution().executedPlan().toString()
    )
    assert rows_of(report_df) == [(1500, 1500, 1499), (7500, 1500, 1499)]
