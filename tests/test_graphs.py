"""Tests that compare the graph jobs with single-machine reference solutions."""

import random
from itertools import pairwise

import numpy as np
import pytest

from shoptrail.operators import graphs, relaxation
from shoptrail.operators.absorption import success_chances
from shoptrail.plans import page_reports, product_reports
from shoptrail.plans.common_sql import build_query
from shoptrail.sources.tables import create_local_dataframe
from tests.compare import query

LINKS = "source bigint, target bigint"

PRODUCT_TRANSITIONS_SQL = build_query("""
    SELECT click_product_id, lead(click_product_id) OVER (
        PARTITION BY sid ORDER BY t, click_product_id)
    FROM actions WHERE sid IS NOT NULL AND t IS NOT NULL AND click_product_id IS NOT NULL
""")

JOURNEY_TRANSITIONS_SQL = build_query(
    """
    SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY place), paid IS NOT NULL
    FROM paths LEFT JOIN payers USING (session_id) WHERE paid IS NULL OR t < paid
    """,
    payers="SELECT session_id, min(t) paid FROM actions WHERE pay_category_ids NOTNULL GROUP BY 1",
)


def compute_exact_pagerank(nodes, edges) -> dict:
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        weights[node_index[source], node_index[target]] += 1
    in_degrees = weights.sum(axis=0)
    weights[weights.sum(axis=1) == 0] = 1
    transitions = 0.85 * weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - transitions.T, np.full(len(nodes), 0.15)
    ) / len(nodes)
    return dict(zip(nodes, zip(in_degrees, scores)))


def compute_exact_conversion_probabilities(source: str) -> dict:
    transitions = query(source, JOURNEY_TRANSITIONS_SQL)
    page_index = {
        page: i for i, page in enumerate({page for page, _, _ in transitions})
    }
    matrix, conversions, totals = np.zeros(
        (len(page_index), len(page_index))
    ), *np.zeros((2, len(page_index)))
    for page, next_page, paid in transitions:
        totals[page_index[page]] += 1
        if next_page is None:
            conversions[page_index[page]] += paid
        else:
            matrix[page_index[page], page_index[next_page]] += 1
    # Repeated squaring uses only sums of products, so zero probabilities stay exactly zero.
    matrix = matrix / totals[:, None]
    probabilities = conversions / totals
    for _ in range(30):
        probabilities = probabilities + matrix @ probabilities
        matrix = matrix @ matrix
    return dict(zip(page_index, zip(totals, probabilities)))


def assert_node_values_close(df, expected: dict) -> None:
    rows = df.collect()
    assert len(rows) == len(expected)
    for node, count, value in rows:
        assert (count, value) == (
            expected[node][0],
            pytest.approx(expected[node][1], 1e-3, 0),
        )


@pytest.mark.parametrize("shop", ["medium", "odd", "idle"])
def test_product_pagerank_converges_to_exact_solution(spark, request, shop):
    source = request.getfixturevalue(shop)
    transitions = query(source, PRODUCT_TRANSITIONS_SQL)
    edges = [(a, b) for a, b in transitions if b not in (None, a)]
    expected = compute_exact_pagerank(
        sorted({product for product, _ in transitions}), edges
    )
    assert_node_values_close(
        product_reports.product_click_rank(spark, source), expected
    )


def test_pagerank_converges_on_long_cycle_with_high_fan_in(spark):
    edges = [*((source, 0) for source in range(25, 400)), *pairwise([*range(25), 0])]
    nodes_df = create_local_dataframe(
        spark, [(node,) for node in range(401)], "node bigint"
    )
    ranks_df = graphs.page_rank(
        nodes_df,
        create_local_dataframe(spark, edges, LINKS).selectExpr("*", "1 AS weight"),
    )
    expected = {
        node: score
        for node, (_, score) in compute_exact_pagerank(range(401), edges).items()
    }
    assert dict(ranks_df.collect()) == pytest.approx(expected, rel=1e-3)


@pytest.mark.parametrize("shop", ["medium", "odd", "idle"])
def test_page_payment_probabilities_converge_to_exact_solution(spark, request, shop):
    source = request.getfixturevalue(shop)
    probabilities_df = page_reports.page_payment_probability(spark, source)
    assert_node_values_close(
        probabilities_df, compute_exact_conversion_probabilities(source)
    )


def test_absorption_probabilities_converge_on_large_graph_with_high_weight_cycle(spark):
    rng, size = random.Random(4), 2600
    transitions = [
        (n, rng.randrange(size), False, rng.randint(1, 30)) for n in [*range(size)] * 4
    ]
    transitions += [(n, None, n % 50 == 0, 4) for n in range(size)]
    transitions += [(0, 1, False, 10**6), (1, 0, False, 10**6)]
    coefficients, conversions, totals = np.zeros((size, size)), *np.zeros((2, size))
    for source, target, success, weight in transitions:
        totals[source] += weight
        conversions[source] += weight * success
        if target is not None:
            coefficients[source, target] -= weight
    expected = dict(
        enumerate(
            zip(totals, np.linalg.solve(coefficients + np.diag(totals), conversions))
        )
    )
    transitions_df = create_local_dataframe(
        spark, transitions, f"{LINKS}, success boolean, weight long"
    )
    assert_node_values_close(success_chances(transitions_df), expected)


def test_probability_is_exactly_zero_when_payment_is_unreachable(spark):
    transitions = [
        (1, 2, False, 3),
        (1, None, True, 1),
        (2, 3, False, 10**6),
        (3, 2, False, 10**6),
    ]
    transitions.append((3, None, False, 1))
    transitions_df = create_local_dataframe(
        spark, transitions, f"{LINKS}, success boolean, weight long"
    )
    assert {
        node: probability
        for node, _, probability in success_chances(transitions_df).collect()
    } == {1: pytest.approx(0.25), 2: 0, 3: 0}


def test_breadth_first_search_traverses_entire_chain(spark):
    edges_df = create_local_dataframe(
        spark, [*pairwise(range(16)), (7, 2), (99, 0)], LINKS
    )
    visited_df = graphs.breadth_first_search(
        edges_df, create_local_dataframe(spark, [(0,)], "node bigint")
    )
    assert sorted(visited_df.collect()) == [
        (0, 0, None),
        *((n, n, n - 1) for n in range(1, 16)),
    ]


def test_connected_components_on_chain_and_star_graphs(spark):
    shuffled = random.Random(2).sample(range(1000, 1200), 200)
    components = [range(300), shuffled, range(2000, 2301)]
    edges = [
        *pairwise(components[0]),
        *pairwise(shuffled),
        *((2300, n) for n in range(2000, 2300)),
    ]
    labels = dict(
        graphs.connected_components(
            create_local_dataframe(spark, edges, LINKS)
        ).collect()
    )
    assert len(labels) == sum(map(len, components))
    for component in components:
        [label] = {labels[node] for node in component}
        assert label in component


def test_pagerank_iterations_do_not_accumulate_columns(spark, monkeypatch):
    step_dfs, original_step = [], relaxation._step
    monkeypatch.setattr(
        relaxation,
        "_step",
        lambda *args: step_dfs.append(original_step(*args)) or step_dfs[-1],
    )
    edges = [(0, 1), (1, 2), (2, 0), (2, 3)]
    edges_df = create_local_dataframe(spark, edges, LINKS).selectExpr(
        "*", "1L AS weight"
    )
    scores = dict(graphs.page_rank(spark.range(4).toDF("node"), edges_df).collect())
    expected = {
        node: score
        for node, (_, score) in compute_exact_pagerank(range(4), edges).items()
    }
    assert scores == pytest.approx(expected, 1e-3)
    assert {len(df.columns) for df in step_dfs} == {3}
