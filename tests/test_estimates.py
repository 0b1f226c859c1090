"""Tests that approximate results stay within their stated error bounds."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from shoptrail.operators import lookalikes, sketches
from shoptrail.plans import estimates
from shoptrail.plans.common_sql import IN_DATE_RANGE, build_query
from shoptrail.plans.inputs import read_actions
from tests.compare import query, rows_of
from tests.shops import make_action

CATEGORY_CLICKS_SQL = build_query("""
    SELECT user_id, click_category_id, count(*) FROM actions
    WHERE user_id IS NOT NULL AND click_category_id IS NOT NULL GROUP BY 1, 2
""")


@pytest.fixture(params=["large", "odd", "idle"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_reach_estimates_close(estimated, exact) -> None:
    assert len(estimated) == len(exact)
    for actual, expected in zip(sorted(estimated), sorted(exact)):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_category_reach(spark, source):
    exact_sql = build_query("""
        SELECT click_category_id, count(*), count(DISTINCT sid), count(DISTINCT user_id)
        FROM actions WHERE click_category_id IS NOT NULL GROUP BY 1
    """)
    assert_reach_estimates_close(
        estimates.approx_category_reach(spark, source).collect(),
        query(source, exact_sql),
    )


def test_task_reach(spark, source):
    exact_sql = build_query(f"""
        SELECT task_id, count(date), count(DISTINCT sid), count(DISTINCT user_id)
        FROM tasks LEFT JOIN actions ON {IN_DATE_RANGE} WHERE problem IS NULL GROUP BY 1
    """)
    assert_reach_estimates_close(
        estimates.approx_task_reach(spark, source).collect(), query(source, exact_sql)
    )


def test_session_quantiles(spark, source):
    exact_sql = build_query("""
        SELECT CAST(start_time AS DATE), list_sort(list(visit_length)), list_sort(list(step_length))
        FROM sessions WHERE start_time IS NOT NULL GROUP BY 1
    """)
    values = {
        (day, measure): sorted_values
        for day, *value_lists in query(source, exact_sql)
        for measure, sorted_values in zip(("visit_length", "step_length"), value_lists)
    }
    rows = estimates.approx_session_quantiles(spark, source).collect()
    assert len(rows) == len(values)
    for day, measure, count, *quantiles, max_value in rows:
        sorted_values = values[day, measure]
        assert (count, max_value) == (len(sorted_values), sorted_values[-1])
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank for rank, value in enumerate(sorted_values, 1) if value == quantile
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.002 * count + 1
            )


def assert_frequent_keywords(rows, exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    reported = {keyword for keyword, _, _ in rows}
    assert reported >= {
        keyword for keyword, count in exact_counts.items() if count >= 0.001 * total
    }
    for keyword, estimate, total_searches in rows:
        assert total_searches == total and exact_counts[keyword] >= 0.0008 * total
        assert abs(estimate - exact_counts[keyword]) <= 0.0002 * total


def test_frequent_keywords(spark, source):
    exact_sql = build_query(
        "SELECT keyword, count(*) FROM actions WHERE keyword NOTNULL GROUP BY 1"
    )
    rows = estimates.approx_frequent_keywords(spark, source).collect()
    assert_frequent_keywords(rows, dict(query(source, exact_sql)))


def test_frequent_keywords_when_cardinality_exceeds_sketch_capacity(spark):
    keyword_expr = "string(if(id % 2 = 0, -id, floor(sqrt(pmod(hash(id), 360000))))) AS search_keyword"
    searches_df = spark.range(0, 500_000, numPartitions=3).selectExpr(keyword_expr)
    exact_counts = dict(searches_df.groupBy("search_keyword").count().collect())
    assert_frequent_keywords(
        sketches.find_frequent_keywords(searches_df).collect(), exact_counts
    )


def test_category_overlap(spark, source):
    users = defaultdict(set)
    for user, category, _ in query(source, CATEGORY_CLICKS_SQL):
        users[category].add(user)
    rows = sorted(estimates.approx_category_overlap(spark, source).collect())
    assert [row[:2] for row in rows] == list(combinations(sorted(users), 2))
    for a, b, overlap in rows:
        exact_jaccard = len(users[a] & users[b]) / len(users[a] | users[b])
        assert overlap == pytest.approx(exact_jaccard, abs=0.01)


def test_category_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    clicks_df = spark.range(300_000).selectExpr(
        "id AS user_id",
        "explode(filter(array(1L, 2L, 3L), n -> id % n = 0)) AS click_category_id",
    )
    overlaps = {
        (a, b): value
        for a, b, value in sketches.estimate_category_overlap(clicks_df).collect()
    }
    assert overlaps == pytest.approx(
        {(1, 2): 1 / 2, (1, 3): 1 / 3, (2, 3): 1 / 4}, abs=0.02
    )


def assert_similar_users(df, source: str) -> None:
    clicks = query(source, CATEGORY_CLICKS_SQL)
    user_index = {user: i for i, user in enumerate({user for user, _, _ in clicks})}
    category_index = {
        category: i
        for i, category in enumerate({category for _, category, _ in clicks})
    }
    profiles = np.zeros((len(user_index), len(category_index)))
    for user, category, count in clicks:
        profiles[user_index[user], category_index[category]] = count
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
    neighbours_by_user = defaultdict(list)
    for user, *neighbour in sorted(df.collect()):
        neighbours_by_user[user].append(neighbour)
    assert neighbours_by_user.keys() == user_index.keys()
    near_optimal_count = 0
    for user, neighbours in neighbours_by_user.items():
        cosines = profiles @ profiles[user_index[user]]
        ranks, neighbour_ids, similarities = zip(*neighbours)
        assert ranks == (1, 2, 3, 4, 5) and len({user, *neighbour_ids}) == 6
        assert list(similarities) == sorted(similarities, reverse=True)
        assert np.allclose(
            similarities, cosines[[user_index[other] for other in neighbour_ids]]
        )
        near_optimal_count += sum(similarities) >= 0.95 * np.sort(cosines)[-6:-1].sum()
    assert near_optimal_count >= 0.9 * len(user_index)


def test_lookalike_users(spark, source):
    assert_similar_users(estimates.approx_lookalike_users(spark, source), source)


def test_lookalikes_stay_accurate_with_small_block_size(spark, large):
    assert_similar_users(
        lookalikes.find_nearest_users(read_actions(spark, large), block_size=16), large
    )


def test_lookalikes_are_independent_of_cluster_configuration(
    spark, cluster, medium, monkeypatch
):
    expected = rows_of(
        lookalikes.find_nearest_users(read_actions(spark, medium), block_size=16)
    )
    monkeypatch.setattr(lookalikes, "parallelism", lambda df: 3)
    assert (
        rows_of(
            lookalikes.find_nearest_users(read_actions(cluster, medium), block_size=16)
        )
        == expected
    )


@pytest.mark.parametrize("users", [1, 3])
def test_lookalikes_return_all_other_users_for_small_inputs(actions_of, users):
    log = [
        make_action("s", 0, user_id=user, click_category_id=user)
        for user in range(users)
    ]
    pairs = lookalikes.find_nearest_users(actions_of(log)).collect()
    assert [row.similarity for row in pairs] == [0] * users * (users - 1)
