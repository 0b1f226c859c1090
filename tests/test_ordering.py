"""Tests that time-sliced windows match a single window partitioned only by key."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lead, when

from shoptrail.operators.ordering import (
    with_time_slice,
    with_global_row_number,
    with_neighbours,
    with_running_aggregates,
    with_successors,
)
from shoptrail.sources.tables import create_local_dataframe
from tests.compare import rows_of


@pytest.fixture
def events(spark):
    """Build events with zero, one or many rows per key and hour, including duplicates."""
    rng = random.Random(7)
    rows = [
        (key, rng.randrange(-5, span) * 900, rng.randrange(3))
        for key, span, size in (
            ("dense", 12, 90),
            ("sparse", 400, 90),
            ("ordinary", 12, 15),
        )
        for _ in range(size)
    ]
    df = create_local_dataframe(spark, rows, "key string, ts bigint, value bigint")
    return with_time_slice(df)


def test_time_slicing_sums_counts_of_duplicate_rows(spark):
    duplicates_df = spark.range(100_000).selectExpr(
        "'robot' AS key", "id % 2 * 3600 AS ts", "1L AS n"
    )
    sliced_df = with_time_slice(duplicates_df, ["n"])
    assert rows_of(sliced_df) == [("robot", 0, 50_000, 0), ("robot", 3600, 50_000, 1)]


def test_lag_and_lead_cross_slice_boundaries(events):
    shifts = {"back_2": ("value", -2), "ahead_1": ("ts", 1), "ahead_3": ("value", 3)}
    window = Window.partitionBy("key").orderBy("ts", "value")
    expected_df = events.withColumns(
        {name: lead(*s).over(window) for name, s in shifts.items()}
    )
    assert rows_of(
        with_neighbours(events, ["key"], ["ts", "value"], shifts)
    ) == rows_of(expected_df)


@pytest.mark.parametrize("wanted", ["true", "value = 1"])
def test_successors_are_found_in_each_subset_across_gaps_and_slices(events, wanted):
    masks = "array(7L, 7L, 7L, 7L, 5L, 2L, 10L, 0L)"
    input_df = events.withColumn("mask", expr(f"{masks}[pmod(hash(ts, value), 8)]"))
    subsets = {"most": 5, "many": 2, "few": 8, "none": 16}
    expected_df = input_df
    for name, bits in subsets.items():
        is_member = expr(f"mask & {bits} != 0")
        window = Window.partitionBy("key", is_member).orderBy("ts", "value")
        expected_df = expected_df.withColumn(
            name, when(is_member, lead("value").over(window))
        )
    order_cols = ["ts", "value"]
    actual_df = with_successors(
        input_df, ["key"], order_cols, "value", "mask", subsets, expr(wanted)
    )
    assert rows_of(actual_df) == rows_of(expected_df.filter(wanted))


def test_running_aggregates_cross_slice_boundaries_in_both_directions(events):
    sparse_ts_expr = "if(value = 0, ts, NULL)"
    by_key = Window.partitionBy("key")
    expected_df = events.withColumns(
        {
            "total": F.sum("value").over(by_key.orderBy("ts")),
            "latest": F.max(expr(sparse_ts_expr)).over(by_key.orderBy("ts")),
            "upcoming": F.min(expr(sparse_ts_expr)).over(by_key.orderBy(desc("ts"))),
        }
    )
    forward_aggs = {"total": ("sum", "value"), "latest": ("max", sparse_ts_expr)}
    actual_df = with_running_aggregates(
        events, ["key"], ["ts"], forward_aggs, {"upcoming": ("min", sparse_ts_expr)}
    )
    assert rows_of(actual_df) == rows_of(expected_df)


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranks_df = with_global_row_number(
        session.range(1000).repartition(5), [desc("id")], "place"
    )
    assert dict(ranks_df.collect()) == {i: 1000 - i for i in range(1000)}
