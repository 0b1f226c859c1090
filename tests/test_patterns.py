"""Co-occurrences and frequent patterns against brute force, with the shortcuts for robots on."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations

import numpy as np
import pytest

from shoptrail.operators import cooccurrence, patterns, skew
from shoptrail.operators.cooccurrence import count_cooccurrences
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import create_local_dataframe
from tests.compare import assert_same_rows, rows_of
from tests.shops import LARGE_ID, make_action


@pytest.mark.parametrize(
    ("at_least", "best", "wide"),
    [(1, None, 6), (3, None, 6), (2, 3, 6), (2, 3, 1), (1, 2, 100)],
)
def test_shared_groups_do_not_depend_on_what_counts_as_wide(
    spark, at_least, best, wide
):
    chance = random.Random(3)
    items = [-1, LARGE_ID, *range(38)]
    sizes = [40, 35, 35, 9, 7, *chance.choices(range(1, 7), k=40)]
    groups = [chance.sample(items, size) for size in sizes]
    shared = Counter(pair for group in groups for pair in permutations(group, 2))
    expected = [(*pair, count) for pair, count in shared.items() if count >= at_least]
    if best:
        expected.sort(key=lambda row: (-row[2], row[1]))
        partners = (
            [row for row in expected if row[0] == item][:best] for item in items
        )
        expected = [
            (*row, rank) for rows in partners for rank, row in enumerate(rows, 1)
        ]
    rows = [
        (f"g{number}", item) for number, group in enumerate(groups) for item in group
    ]
    members = create_local_dataframe(spark, rows, "group string, item bigint")
    assert_same_rows(
        rows_of(count_cooccurrences(members, at_least, best, wide)), expected
    )


def test_two_robots_that_click_a_whole_catalogue_are_not_paired_out(spark):
    catalogue = 100_000
    members = spark.range(catalogue).selectExpr(
        "explode(array('a', 'b')) AS group", "id AS item"
    )
    partners = (
        count_cooccurrences(members, at_least=2, best=2)
        .groupBy("other", "shared")
        .count()
    )
    assert rows_of(partners) == [
        (0, 2, catalogue - 1),
        (1, 2, catalogue - 1),
        (2, 2, 2),
    ]


def test_a_robot_is_not_paired_out_when_crawlers_cut_its_items_into_many_classes(spark):
    # Each product is seen by the robot and by the crawlers of its row and its column in a square.
    side = 120
    groups = f"explode(array('robot', concat('row', id div {side}), concat('column', id % {side})))"
    members = spark.range(side * side).selectExpr(f"{groups} AS group", "id AS item")
    best = count_cooccurrences(members, at_least=2, best=1, wide=side // 2)
    in_a_line = (
        f"(item div {side} = other div {side} OR item % {side} = other % {side})"
    )
    assert best.filter(f"shared = 2 AND {in_a_line}").count() == side * side


def test_twenty_differing_crawlers_leave_only_the_pairs_that_can_rank(
    spark, monkeypatch
):
    seen = np.random.default_rng(0).random((2000, 20)) < 0.6
    shared = seen.astype(int) @ seen.T * (1 - np.eye(2000, dtype=int))
    expected = [
        (item, other, int(shared[item, other]), rank)
        for item, others in enumerate(
            np.argsort(-shared, kind="stable")[:, :10].tolist()
        )
        for rank, other in enumerate(others, 1)
    ]
    stored = []
    monkeypatch.setattr(
        cooccurrence,
        "materialize",
        lambda rows: stored.append(materialize(rows)) or stored[-1],
    )
    members = create_local_dataframe(
        spark, np.argwhere(seen).tolist(), "item bigint, group bigint"
    )
    assert_same_rows(
        rows_of(count_cooccurrences(members, at_least=2, best=10)), expected
    )
    assert max(table.count() for table in stored) <= 2000 * 11


def test_order_sets_equal_those_counted_from_all_subsets(actions_of):
    chance = random.Random(5)
    baskets = [
        range(14),
        *(chance.sample(range(14), chance.randint(1, 7)) for _ in range(40)),
    ]
    log = [
        make_action(f"s{number}", 0, order_product_ids=f"{product},x,{product}")
        for number, basket in enumerate(baskets)
        for product in basket
    ]
    log += [
        make_action(None, 0, order_product_ids="1,2,3"),
        make_action("none", 0, order_product_ids=""),
    ]
    counts = Counter(
        s for b in baskets for n in (2, 3, 4) for s in combinations(sorted(b), n)
    )
    expected = [
        (",".join(map(str, products)), len(products), count, count / len(baskets))
        for products, count in counts.items()
        if count >= 3
    ]
    assert_same_rows(rows_of(patterns.order_sets(actions_of(log))), expected)


def test_page_sequences_survive_the_condensing_of_paths(actions_of):
    chance = random.Random(11)
    popularity = [30, 12, 3, 2, 1]
    paths = [
        chance.choices(range(5), popularity, k=chance.randint(1, 36)) for _ in range(30)
    ]
    log = [
        make_action(f"s{number}", place * (20, 200, 5000)[number % 3], page_id=page)
        for number, path in enumerate(paths)
        for place, page in enumerate(path)
    ]
    counts = Counter(
        s for path in paths for n in (2, 3, 4) for s in set(combinations(path, n))
    )
    expected = [
        (",".join(map(str, pages)), count)
        for pages, count in counts.items()
        if count >= 3
    ]
    found = patterns.page_sequences(actions_of(log), Fraction(1, 10))
    assert_same_rows(rows_of(found.select("page_sequence", "session_count")), expected)


def test_more_views_are_condensed_and_mined_in_more_tasks(actions_of, monkeypatch):
    tasks = []
    mine = patterns.PrefixSpan.findFrequentSequentialPatterns

    def noted(rows):
        tasks.append(rows.rdd.getNumPartitions())
        return rows

    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(patterns, "materialize", lambda rows: materialize(noted(rows)))
    monkeypatch.setattr(
        patterns.PrefixSpan, mine.__name__, lambda by, rows: mine(by, noted(rows))
    )
    log = [
        make_action(f"s{number}", page, page_id=page)
        for number in range(120)
        for page in (1, 2)
    ]
    assert rows_of(patterns.page_sequences(actions_of(log))) == [("1,2", 2, 120, 1.0)]
    assert tasks[-2:] == [12, 12]
