"""Frequent pattern mining: itemsets of ordered products and sequential patterns of page views."""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count_distinct, count_if, expr, lag, lead

from shoptrail.operators import paths
from shoptrail.operators.cooccurrence import get_session_items, count_cooccurrences
from shoptrail.operators.skew import look_up, choose_partition_count
from shoptrail.sources.scratch import materialize, self_contained
from shoptrail.sources.tables import create_local_dataframe

# Minimum number of sessions a pattern must appear in, regardless of log size.
MIN_SESSIONS = 3


def _min_support_count(session_count: int, support: Fraction) -> int:
    return max(MIN_SESSIONS, ceil(session_count * support))


@self_contained
def order_sets(
    actions: DataFrame, support: Fraction = Fraction(1, 10_000), largest: int = 4
) -> DataFrame:
    """Find frequent itemsets of two to ``largest`` products in session baskets.

    Basket subsets are never enumerated. Itemsets are extended one product at a time, in ascending
    frequency order and only through frequent pairs, and a semi join checks that the basket contains
    the new product. The work per basket is therefore bounded by the result size rather than the
    basket size. Every join distributes the baskets of a best seller across many tasks.
    """
    ordered_items = get_session_items(actions, "explode(order_product_ids)")
    basket_count = ordered_items.select("group").distinct().count()
    min_count = _min_support_count(basket_count, support)
    frequent_items = materialize(
        ordered_items.groupBy("item").count().filter(f"count >= {min_count}")
    )
    basket_items = materialize(
        look_up(ordered_items, frequent_items, "item", ["group"], "semi")
    )
    frequent_pairs = materialize(
        count_cooccurrences(basket_items, min_count)
        .join(frequent_items, "item")
        .join(frequent_items.toDF("other", "other_count"), "other")
        .filter("count < other_count OR (count = other_count AND item < other)")
        .select("item", "other", "shared")
    )

    def extend_itemsets(candidates: DataFrame) -> DataFrame:
        return (
            look_up(candidates, frequent_pairs, "item", ["group"])
            .selectExpr("group", "array_append(items, other) AS items", "other AS item")
            .join(basket_items, ["group", "item"], "semi")
        )

    levels = [
        frequent_pairs.selectExpr("array(item, other) AS items", "shared AS count")
    ]
    candidates = materialize(
        extend_itemsets(
            basket_items.selectExpr("group", "array(item) AS items", "item")
        )
    )
    for _ in range(2, largest):
        candidates = materialize(extend_itemsets(candidates))
        levels.append(
            materialize(
                candidates.groupBy("items").count().filter(f"count >= {min_count}")
            )
        )
        candidates = look_up(candidates, levels[-1], "items", ["group"], "semi")
    return reduce(DataFrame.unionByName, levels).selectExpr(
        "array_join(sort_array(items), ',') AS product_set",
        "size(items) AS set_size",
        "count AS basket_count",
        f"count / {basket_count} AS support",
    )


@self_contained
def page_sequences(
    actions: DataFrame, support: Fraction = Fraction(1, 50), longest: int = 4
) -> DataFrame:
    """Find frequent sequences of two to ``longest`` pages in session paths, allowing gaps.

    PrefixSpan needs each path in a single row, so paths are first pruned per hour, per day and per
    session. This bounds their length while preserving exactly the same sequences.
    """
    if not 2 <= longest <= 4:
        raise ValueError("sequences have two to four pages")
    sliced_views = materialize(paths.get_sliced_views(actions))
    num_partitions = choose_partition_count(
        sliced_views.sparkSession, sliced_views.count()
    )
    session_count = sliced_views.select("session_id").distinct().count()
    min_count = _min_support_count(session_count, support)
    frequent_pages = materialize(
        sliced_views.groupBy("page_id")
        .agg(count_distinct("session_id").alias("sessions"))
        .filter(f"sessions >= {min_count}")
    )
    views = look_up(
        sliced_views, frequent_pages, "page_id", ["session_id", "ts"], "semi"
    ).selectExpr(
        "session_id",
        "slice",
        "ts",
        "page_id",
        f"explode(sequence(1, least(views, {longest}))) nth",
    )
    pruned_views = views.withColumn("day", expr("floor(slice / 24)"))
    for piece in (["session_id", "slice"], ["session_id", "day"], ["session_id"]):
        pruned_views = _prune_redundant_views(pruned_views, piece, num_partitions)
    sorted_views_sql = "sort_array(collect_list(struct(ts, page_id)))"
    sequences = materialize(
        pruned_views.groupBy("session_id").agg(
            expr(
                f"transform({sorted_views_sql}, view -> array(view.page_id)) AS sequence"
            )
        )
    )
    return (
        _run_prefix_span(sequences, min_count, longest, num_partitions)
        .filter("size(sequence) > 1")
        .selectExpr(
            "array_join(flatten(sequence), ',') AS page_sequence",
            "size(sequence) AS page_count",
            "freq AS session_count",
            f"freq / {session_count} AS support",
        )
    )


def _run_prefix_span(
    sequences: DataFrame, min_count: int, longest: int, num_partitions: int
) -> DataFrame:
    sequence_count = sequences.count()
    if sequence_count < min_count:
        return create_local_dataframe(
            sequences.sparkSession, [], "sequence array<array<bigint>>, freq bigint"
        )
    # PrefixSpan multiplies minSupport by the sequence count and rounds up, hence the 0.5 offset.
    prefix_span = PrefixSpan(
        minSupport=(min_count - 0.5) / sequence_count, maxPatternLength=longest
    )
    # PrefixSpan groups paths by prefix using as many tasks as its input has partitions.
    return prefix_span.findFrequentSequentialPatterns(
        sequences.repartition(num_partitions)
    )


def _prune_redundant_views(
    views: DataFrame, piece: Sequence[str], num_partitions: int
) -> DataFrame:
    """Prune each path segment, keyed by ``piece``, preserving all sequences of up to four pages.

    If a segment contains a, b, c, d, the sequence also matches using its first a, the first b after
    that, its last d and the last c before that. It is therefore enough to keep each page's first
    and last view as landmarks, plus each page's first and last view between adjacent landmarks.

    A task holds three sorts of its rows at once, so ``num_partitions`` must scale with the input.
    """
    order_by = ["ts", "page_id", "nth"]

    def is_first_or_last_view(*extra_keys: str):
        page_window = Window.partitionBy(*piece, *extra_keys, "page_id").orderBy(
            *order_by
        )
        return (
            lag("ts").over(page_window).isNull() | lead("ts").over(page_window).isNull()
        )

    running_landmark_count = count_if("landmark").over(
        Window.partitionBy(*piece).orderBy(*order_by)
    )
    return (
        views.repartition(num_partitions, *piece)
        .withColumn("landmark", is_first_or_last_view())
        .withColumn("stretch", running_landmark_count)
        .withColumn("needed", is_first_or_last_view("stretch", "landmark"))
        .filter("needed")
        .select(views.columns)
    )
