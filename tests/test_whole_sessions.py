"""Only skewed sessions should be sliced; regular sessions are shuffled once without splitting."""

import pytest
from pyspark.sql import functions as F

from shoptrail.operators import paths
from tests.compare import largest_partition_share
from tests.shops import write_source


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    records_written = metric.get().value() if metric.isDefined() else 0
    return records_written + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


@pytest.mark.parametrize("second", ["id * 7", "0"], ids=["robot", "copies"])
def test_skewed_session_is_sliced_and_partitions_scale_with_view_count(
    cluster, monkeypatch, second
):
    monkeypatch.setattr(paths, "_VIEWS_PER_TASK", 10_000)
    actions_df = cluster.range(300_000).selectExpr(
        "if(id % 3 = 0, 'busy', string(id div 15)) AS session_id",
        f"if(id % 3 = 0, {second}, id) AS ts",
        "id % 3 AS page_id",
    )
    unsliced_df, sliced_df, _ = paths.split_skewed_sessions(actions_df)
    assert (
        unsliced_df.filter("session_id = 'busy'").isEmpty()
        and largest_partition_share(unsliced_df) < 0.05
    )
    assert largest_partition_share(sliced_df) * sliced_df.count() < 10_000
    assert unsliced_df.count() + sliced_df.agg(F.sum("views")).first()[0] == 300_000
