"""Path analysis. A path is a session's timestamped page views, ordered by time, then page id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit, row_number

from shoptrail.operators.actions import drop_nulls, sums
from shoptrail.operators.ordering import with_time_slice, with_neighbours
from shoptrail.operators.skew import detect_hot_keys, repartition_for_grouping

PATH_ORDER = ("ts", "page_id")
# Tasks that process whole sessions sort and group them several times, so they get fewer rows.
_VIEWS_PER_TASK = 200_000


def page_views(actions: DataFrame, *columns: str) -> DataFrame:
    """Return the actions that belong to a path, with ``views`` set to 1 and any extra columns."""
    return drop_nulls(actions, "session_id", *PATH_ORDER).selectExpr(
        "session_id", *PATH_ORDER, *columns, "1L AS views"
    )


def get_sliced_views(actions: DataFrame, *columns: str) -> DataFrame:
    """Return :func:`page_views` with a time slice added and duplicates aggregated.

    Views of a page within the same second are adjacent in the path, so one row can represent many.
    """
    return with_time_slice(page_views(actions, *columns), ["views"])


def repartition_sliced_views(actions: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`get_sliced_views`, but co-locate each slice and fit the partition count to the data.

    Duplicates are aggregated only for skewed sessions, which saves a shuffle for all other views.
    """
    views = with_time_slice(page_views(actions, *columns)).drop("views")
    session_ids = drop_nulls(actions.select("session_id"), "session_id")
    repartitioned = repartition_for_grouping(
        views, ["session_id", "slice"], census=session_ids
    )
    return repartitioned.withColumnRenamed("copies", "views")


def split_skewed_sessions(
    actions: DataFrame, *columns: str
) -> tuple[DataFrame, DataFrame, int]:
    """Return :func:`page_views` for regular sessions and :func:`get_sliced_views` for skewed ones.

    Each regular session fits in one partition of bounded size, so processing it needs no further
    shuffle. Only sessions that would overload a partition incur the cost of slicing and boundary
    handling. The third return value is the number of partitions in each DataFrame.
    """
    session_ids = drop_nulls(actions.select("session_id"), "session_id")
    hot_key_filter, num_partitions = detect_hot_keys(session_ids, _VIEWS_PER_TASK)
    is_skewed = lit(False) if hot_key_filter is None else hot_key_filter
    regular_views = page_views(actions.filter(~is_skewed), *columns).repartition(
        num_partitions, "session_id"
    )
    skewed_views = get_sliced_views(actions.filter(is_skewed), *columns).repartition(
        num_partitions, "session_id", "slice"
    )
    return regular_views, skewed_views, num_partitions


def moves(
    sliced_views: DataFrame,
    keys: Sequence[str] = ("session_id",),
    order: Sequence[str] = PATH_ORDER,
) -> DataFrame:
    """Return page transitions as rows of ``from_page``, ``to_page`` and a ``moves`` count.

    Every view produces one transition. ``to_page`` is null for the last view in a path.
    """
    return to_transitions(
        with_neighbours(sliced_views, keys, order, {"next_page": ("page_id", 1)})
    )


def to_transitions(views: DataFrame) -> DataFrame:
    """Convert views that already have a ``next_page`` column to transitions; see :func:`moves`."""
    return (
        views.selectExpr(
            "*", "stack(2, next_page, 1L, page_id, views - 1) AS (to_page, moves)"
        )
        .filter("moves > 0")
        .withColumnRenamed("page_id", "from_page")
        .drop("next_page", "views")
    )


def transitions(actions: DataFrame) -> DataFrame:
    """Count how often, and in how many sessions, each page directly follows another."""
    outgoing_total = F.sum("transition_count").over(Window.partitionBy("from_page"))
    pair_cols = ["from_page", "to_page"]
    return (
        drop_nulls(moves(get_sliced_views(actions)), "to_page")
        .groupBy("session_id", *pair_cols)
        .agg(*sums("moves"))
        .groupBy(*pair_cols)
        .agg(
            F.sum("moves").alias("transition_count"), count("*").alias("session_count")
        )
        .withColumn("share", col("transition_count") / outgoing_total)
    )


def compute_engagement(actions: DataFrame) -> DataFrame:
    """Compute views, entries, exits, bounces and average dwell time in seconds for each page."""
    offsets = {"previous_ts": ("ts", -1), "next_ts": ("ts", 1)}
    return (
        with_neighbours(get_sliced_views(actions), ["session_id"], PATH_ORDER, offsets)
        .groupBy("page_id")
        .agg(
            expr("sum(views) AS view_count"),
            expr("count_if(previous_ts IS NULL) AS entry_count"),
            expr("count_if(next_ts IS NULL) AS exit_count"),
            expr(
                "count_if(views = 1 AND nvl(previous_ts, next_ts) IS NULL) AS bounce_count"
            ),
            expr("sum(double(coalesce(next_ts - ts, 0))) AS dwell"),
        )
        .withColumn(
            "avg_dwell_seconds", expr("try_divide(dwell, view_count - exit_count)")
        )
        .drop("dwell")
    )


def top_subpaths(actions: DataFrame, length: int = 4, limit: int = 100) -> DataFrame:
    """Return the top subpaths of ``length`` pages by session count, ignoring consecutive repeats."""
    pages = [f"page_{position}" for position in range(1, length + 1)]
    regular_views, skewed_views, num_partitions = split_skewed_sessions(actions)
    # Flagging the first occurrence per session uses less memory than grouping by session and subpath.
    subpath_window = Window.partitionBy(*pages, "session_id").orderBy("session_id")
    is_first = row_number().over(subpath_window) == 1
    regular_subpaths = _build_subpaths(
        _drop_consecutive_duplicates(regular_views), pages
    ).withColumns({"first": is_first, "count": lit(1)})
    # Skewed sessions compress so well that Spark would coalesce them into a few large partitions.
    repartitioned = _drop_consecutive_duplicates(skewed_views).repartition(
        num_partitions, "session_id", "slice"
    )
    # They may also repeat a subpath any number of times, so aggregate repeats before the shuffle.
    skewed_subpaths = (
        _build_subpaths(repartitioned, pages).groupBy("session_id", *pages).count()
    )
    order_by = [desc("session_count"), desc("occurrences"), *pages]
    return (
        regular_subpaths.unionByName(skewed_subpaths.withColumn("first", lit(True)))
        .groupBy(*pages)
        .agg(
            count_if("first").alias("session_count"),
            F.sum("count").alias("occurrences"),
        )
        .orderBy(*order_by)
        .limit(limit)
        .select(row_number().over(Window.orderBy(*order_by)).alias("path_rank"), "*")
    )


def _drop_consecutive_duplicates(views: DataFrame) -> DataFrame:
    """Drop views that directly follow a view of the same page."""
    return (
        with_neighbours(views, ["session_id"], PATH_ORDER, {"before": ("page_id", -1)})
        .filter("NOT before <=> page_id")
        .drop("before", "views")
    )


def _build_subpaths(views: DataFrame, pages: Sequence[str]) -> DataFrame:
    """Return the session id and ``pages`` of the subpath starting at each view, if complete."""
    offsets = {name: ("page_id", offset) for offset, name in enumerate(pages)}
    subpaths = drop_nulls(
        with_neighbours(views, ["session_id"], PATH_ORDER, offsets), pages[-1]
    )
    return subpaths.select("session_id", *pages)
