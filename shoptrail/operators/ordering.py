"""Window and ranking operations that stay parallel under key skew.

A window partitioned by session sorts the whole session in one task, and a bot session can be a
third of the log. Each key's rows are therefore split into hourly *slices*, after duplicates within
the same second have been aggregated. This bounds both the size and the number of a key's slices by
time. Windows run within each slice, and slice boundaries are resolved using a few rows from each.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    last,
    lead,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from shoptrail.functions.clock import HOUR
from shoptrail.operators.actions import sums
from shoptrail.sources.scratch import checkpoint
from shoptrail.sources.tables import create_local_dataframe

_MERGE_EXPRESSIONS = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def with_time_slice(df: DataFrame, count_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``slice``, the hourly bucket of ``ts``.

    If ``count_cols`` is given, rows that match on all other columns are first merged by summing
    those columns, so map-side aggregation reduces any number of duplicates.
    """
    if count_cols:
        df = df.groupBy(df.drop(*count_cols).columns).agg(*sums(*count_cols))
    return df.withColumn("slice", expr(f"nvl(floor(ts / {HOUR}), 0)"))


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    offsets: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Add values from neighbouring rows, equivalent to ``lag`` and ``lead`` over each key.

    ``offsets`` maps each new column to a non-null source column and an offset, negative for
    earlier rows. ``df`` comes from :func:`with_time_slice`, or may omit ``slice`` if every key is
    known to have few rows. ``order_by`` must start with ``ts``, and only identical rows may tie.
    """
    if "slice" not in df.columns:
        key_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {name: lead(*spec).over(key_window) for name, spec in offsets.items()}
        )
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    cross_slice_window = Window.partitionBy(*keys).orderBy("slice", "place")
    max_offset = max(abs(offset) for _, offset in offsets.values())
    position_cols = {
        "place": F.row_number().over(slice_window),
        "beyond": lead("ts", max_offset).over(slice_window),
    }
    neighbour_cols = {
        name: lead(*spec).over(slice_window) for name, spec in offsets.items()
    }
    boundary_cols = {
        name: coalesce(name, lead(*spec).over(cross_slice_window))
        for name, spec in offsets.items()
    }
    windowed = df.withColumns({**neighbour_cols, **position_cols})
    is_boundary = expr(f"place <= {max_offset} OR beyond IS NULL")
    boundary_rows = windowed.filter(is_boundary).withColumns(boundary_cols)
    return windowed.filter(~is_boundary).unionByName(boundary_rows).drop(*position_cols)


def with_successors(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    mask_col: str,
    subset_masks: Mapping[str, int],
    output_filter: Column,
) -> DataFrame:
    """Return rows matching ``output_filter``, with their key's next ``value_col`` in each subset.

    ``subset_masks`` maps each new column to the bits of ``mask_col`` that identify one subset. The
    new column is null for rows outside that subset. Filtered-out rows still count as successors.
    ``value_col`` must be non-null; ``df`` and ``order_by`` are as for :func:`with_neighbours`.
    Rows are never duplicated, even if they belong to several subsets.
    """
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    row_mask = col(mask_col)
    helper_cols = {
        "place": F.row_number().over(slice_window),
        "adjacent": lead(value_col).over(slice_window),
        "opens": row_mask.bitwiseAND(
            bitwise_not(lag(mask_col, 1, 0).over(slice_window))
        ),
        "closes": row_mask.bitwiseAND(
            bitwise_not(lead(mask_col, 1, 0).over(slice_window))
        ),
    }
    # Rows that start or end a run of any subset share one partition per key; the rest stay sliced.
    subpartition = expr("if(opens | closes = 0, slice, NULL)")
    # Sort descending to get an expanding frame. Spark recomputes a shrinking frame for every row.
    reverse_window = Window.partitionBy(*keys, "lane").orderBy(
        desc("slice"), desc("place")
    )
    later_rows_window = reverse_window.rowsBetween(Window.unboundedPreceding, -1)

    def get_successor(subset_mask: int) -> Column:
        is_member = row_mask.bitwiseAND(subset_mask) != 0
        next_run_value = last(when(is_member, col(value_col)), ignorenulls=True).over(
            later_rows_window
        )
        return when(expr(f"closes & {subset_mask} != 0"), next_run_value).when(
            is_member, col("adjacent")
        )

    return (
        df.withColumns(helper_cols)
        .filter(output_filter | expr("opens != 0"))
        .withColumn("lane", subpartition)
        .withColumns({name: get_successor(mask) for name, mask in subset_masks.items()})
        .filter(output_filter)
        .drop("lane", *helper_cols)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    forward_aggs: Mapping[str, tuple[str, str]],
    backward_aggs: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Add forward and backward running aggregates per key, including the current row and its ties.

    Each new column maps to a function (``sum``, ``min`` or ``max``) and a SQL expression. ``df``
    comes from :func:`with_time_slice` and is read twice. ``order_by`` must start with ``ts``.
    """
    slice_aggs = []
    running_cols = {}
    carry_cols = {}
    merged_cols = {}
    for direction, aggs in ((asc, forward_aggs), (desc, backward_aggs or {})):
        slice_window = Window.partitionBy(*keys, "slice").orderBy(
            *map(direction, order_by)
        )
        cross_slice_window = Window.partitionBy(*keys).orderBy(direction("slice"))
        prior_slices_window = cross_slice_window.rowsBetween(
            Window.unboundedPreceding, -1
        )
        for name, (agg_func, value_sql) in aggs.items():
            slice_aggs.append(expr(f"{agg_func}({value_sql}) AS {name}"))
            running_cols[name] = expr(f"{agg_func}({value_sql})").over(slice_window)
            carry_cols[f"{name}_carried"] = expr(f"{agg_func}({name})").over(
                prior_slices_window
            )
            merged_cols[name] = expr(
                _MERGE_EXPRESSIONS[agg_func].format(name, f"{name}_carried")
            )
    slice_totals = df.groupBy(*keys, "slice").agg(*slice_aggs)
    return (
        df.withColumns(running_cols)
        .join(
            slice_totals.withColumns(carry_cols).drop(*running_cols), [*keys, "slice"]
        )
        .withColumns(merged_cols)
        .select(*df.columns, *merged_cols)
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    For limits up to 1,000, Spark applies the limit within each partition before the shuffle, so no
    single task receives all of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Number all rows from 1 in ``rank_col`` without moving them to a single partition.

    Each sorted range partition is numbered separately, then offset by the preceding row count.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"range_no": spark_partition_id(), rank_col: monotonically_increasing_id()}
        )
    )
    offsets, next_row_number = [], 1
    partition_stats = sorted_df.groupBy("range_no").agg(F.min(rank_col), count("*"))
    for partition_id, first_id, row_count in sorted(partition_stats.collect()):
        offsets.append((partition_id, next_row_number - first_id))
        next_row_number += row_count
    offsets_df = create_local_dataframe(
        df.sparkSession, offsets, "range_no int, shift bigint"
    )
    return (
        sorted_df.join(broadcast(offsets_df), "range_no")
        .withColumn(rank_col, expr(f"{rank_col} + shift"))
        .select(*df.columns, rank_col)
    )


def parallelism(df: DataFrame) -> int:
    """Return a partition count for small, compute-heavy data that Spark would otherwise coalesce."""
    return df.sparkSession.sparkContext.defaultParallelism
