"""Exact co-occurrence counts for item pairs, such as the number of sessions that clicked both.

Typical sessions contain a few items, so their pairs are counted directly. A bot session may contain
the whole catalogue, which makes enumerating its pairs infeasible. Items in such *wide* groups are
therefore assigned to equivalence classes by the set of wide groups they belong to. Two items share
exactly as many wide groups as their classes do, and a single bot of any size produces one class.
When many crawlers produce many classes, these are compared tile by tile, and each task emits only
the pairs that can still qualify. No group is dropped or truncated.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from shoptrail.operators.actions import drop_nulls
from shoptrail.operators.ordering import (
    with_global_row_number,
    parallelism,
    top_per_group,
)
from shoptrail.operators.skew import look_up
from shoptrail.sources.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WIDE_GROUP_THRESHOLD = 512


def get_session_items(actions: DataFrame, item_expr: str) -> DataFrame:
    """Return distinct (``group``, ``item``) pairs of session id and ``item_expr`` value."""
    session_items = actions.selectExpr("session_id AS group", f"{item_expr} AS item")
    return materialize(drop_nulls(session_items, "group", "item").distinct())


def count_cooccurrences(
    members: DataFrame,
    at_least: int = 1,
    best: int | None = None,
    wide: int = WIDE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return (``item``, ``other``, ``shared``) for pairs sharing ``at_least`` groups or more.

    ``members`` holds distinct (``group``, ``item``) rows and is read several times. Each pair
    appears in both directions. If ``best`` is set, only that many pairs are kept per item, ranked
    in ``other_rank`` by descending count, then ascending id. Groups with more than ``wide`` items
    are counted by equivalence class; this threshold doesn't affect the result.
    """
    wide_groups = materialize(
        members.groupBy("group").count().filter(f"count > {wide}")
    )
    if wide_groups.isEmpty():
        pairs = _symmetrize_pairs(_count_narrow_groups(members), at_least)
    else:
        wide_groups = materialize(
            with_global_row_number(wide_groups, ["count", "group"], "number")
        )
        narrow_counts = _count_narrow_groups(
            look_up(members, wide_groups, "group", ["item"], "anti")
        )
        memberships = materialize(
            look_up(members, wide_groups, "group", ["item"])
            .groupBy("item")
            .agg(expr("sort_array(collect_list(number)) AS groups"))
        )
        pairs = (
            _symmetrize_pairs(
                _add_wide_group_counts(materialize(narrow_counts), memberships),
                at_least,
            )
            .union(_find_wide_group_pairs(memberships, at_least, best, wide))
            .groupBy("item", "other")
            .agg(F.max("shared").alias("shared"))
        )
    if best is None:
        return pairs
    return top_per_group(pairs, ["item"], [desc("shared"), "other"], best, "other_rank")


def _count_narrow_groups(members: DataFrame) -> DataFrame:
    """Count pairs in bounded-size groups within each task, shuffling counts rather than pairs."""
    return (
        members.repartition("group")
        .groupBy("group")
        .agg(expr("sort_array(collect_list(item)) AS items"))
        .filter("size(items) > 1")
        .selectExpr("items", "posexplode(items) AS (at, item)")
        .selectExpr("item", "explode(slice(items, at + 2, size(items))) AS other")
        .groupBy("item", "other")
        .agg(count("*").alias("shared"))
    )


def _symmetrize_pairs(pairs: DataFrame, at_least: int) -> DataFrame:
    return pairs.filter(f"shared >= {at_least}").selectExpr(
        "stack(2, item, other, other, item) AS (item, other)", "shared"
    )


def _add_wide_group_counts(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Increase each pair's count by the number of wide groups containing both items."""
    with_item_groups = look_up(pairs, memberships, "item", ["other"], "left")
    with_both_groups = look_up(
        with_item_groups, memberships.toDF("other", "theirs"), "other", ["item"], "left"
    )
    return with_both_groups.selectExpr(
        "item",
        "other",
        "shared + nvl(array_size(array_intersect(groups, theirs)), 0) AS shared",
    )


def _find_wide_group_pairs(
    memberships: DataFrame, at_least: int, best: int | None, wide: int
) -> DataFrame:
    """Find pairs that could qualify on wide groups alone. A class's id is its minimum item id.

    Each step keeps the top ``best + 1`` rows because one of them may be a self-pair.
    """

    def keep_top_candidates(df: DataFrame, key: str, *order_by) -> DataFrame:
        return (
            df
            if best is None
            else top_per_group(df, [key], order_by, best + 1, "n").drop("n")
        )

    classes = materialize(
        memberships.groupBy("groups").agg(F.min("item").alias("class"))
    )
    item_classes = materialize(
        look_up(memberships, classes, "groups", ["item"]).drop("groups")
    )
    class_pairs = _compare_classes(classes, at_least, wide, best and best + 1)
    top_class_pairs = materialize(
        keep_top_candidates(class_pairs, "class", desc("shared"), "other_class")
    )
    other_items = keep_top_candidates(
        item_classes.toDF("other", "other_class"), "other_class", "other"
    )
    candidates = look_up(top_class_pairs, other_items, "other_class", ["class"])
    candidates = keep_top_candidates(candidates, "class", desc("shared"), "other")
    pairs = look_up(item_classes, candidates, "class", ["item"])
    return pairs.filter("item != other").select("item", "other", "shared")


def _compare_classes(
    classes: DataFrame, at_least: int, wide: int, keep: int | None
) -> DataFrame:
    """Return class pairs sharing enough groups, limited to the top ``keep`` per class and tile.

    Each pair is counted under the smallest group it shares. That group can't be among either
    class's ``at_least - 1`` largest, so those are skipped, which also prunes a lone bot's group.
    """
    group_prefix_sql = f"slice(groups, 1, greatest(size(groups) - {at_least - 1}, 0))"
    group_classes = classes.selectExpr(
        f"explode({group_prefix_sql}) AS group", "class", "groups"
    )
    tile_counts = group_classes.groupBy("group").agg(
        expr(f"int(ceil(count(*) / {wide})) AS tiles")
    )
    tiles = materialize(
        look_up(group_classes, tile_counts, "group", ["class"])
        .groupBy("group", "tiles", expr("pmod(hash(class), tiles) AS tile"))
        .agg(expr("collect_list(struct(class, groups)) AS others"))
    )
    return (
        tiles.selectExpr(
            "group", "others AS own", "explode(sequence(0, tiles - 1)) AS tile"
        )
        .repartition(parallelism(tiles), "group", "tile")
        .join(tiles.hint("merge"), ["group", "tile"])
        .select("group", "own", "others")
        .mapInArrow(
            partial(_compare_tiles, at_least=at_least, keep=keep),
            "class bigint, other_class bigint, shared bigint",
        )
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], at_least: int, keep: int | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group, left_tile, right_tile in zip(*batch.columns):
            classes = pa.concat_arrays(
                [left_tile.values, right_tile.values.sort(by="class")]
            )
            class_ids = classes.field("class").to_numpy().astype(np.int64)
            group_lists = classes.field("groups")
            groups, col_idx = np.unique(group_lists.flatten(), return_inverse=True)
            incidence = np.zeros((len(classes), len(groups)), np.float32)
            incidence[group_lists.value_parent_indices(), col_idx] = 1
            left = incidence[: len(left_tile)]
            right = incidence[len(left_tile) :]
            is_smaller = groups < group.as_py()
            shared_counts = (left @ right.T) * (
                left[:, is_smaller] @ right[:, is_smaller].T == 0
            )
            top_idx = np.argsort(-shared_counts, axis=1, kind="stable")[:, :keep]
            top_counts = np.take_along_axis(shared_counts, top_idx, axis=1).astype(
                np.int64
            )
            rows, ranks = np.nonzero(top_counts >= at_least)
            yield pa.record_batch(
                [
                    class_ids[rows],
                    class_ids[len(left_tile) + top_idx[rows, ranks]],
                    top_counts[rows, ranks],
                ],
                ["class", "other_class", "shared"],
            )
