"""Tests that models beat baselines on held-out data, avoid leakage and handle edge-case logs."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from shoptrail.models import (
    anomalies,
    embeddings,
    next_page,
    payment,
    recommendations,
    returning,
    traffic,
)
from shoptrail.plans import predictions
from shoptrail.plans.common_sql import build_query
from shoptrail.plans.inputs import read_actions
from shoptrail.sources.tables import read_users
from tests.compare import assert_same_rows, query, rows_of
from tests.shops import make_action

CUTOFF_DATE_SQL = "(SELECT max(action_date) - 6 FROM actions)"


@pytest.fixture(params=["large", "odd", "idle"])
def shop(request):
    """Return a source and whether it is large enough to evaluate model quality."""
    return request.getfixturevalue(request.param), request.param == "large"


def compute_roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_payment_model_beats_activity_baseline(spark, shop, tmp_path):
    source, check_quality = shop
    expected_sql = build_query(
        f"""
        SELECT sid, count(*), bool_or(paid IS NOT NULL) FROM actions JOIN starts USING (sid)
        WHERE began >= {CUTOFF_DATE_SQL} AND t < began + INTERVAL 60 SECOND
            AND (paid IS NULL OR paid >= began + INTERVAL 60 SECOND)
        GROUP BY sid
        """,
        starts="""
        SELECT sid, min(t) AS began, min(t) FILTER (pay_category_ids IS NOT NULL) AS paid
        FROM actions GROUP BY sid
        """,
    )
    rows = rows_of(predictions.session_payment_model(spark, source, str(tmp_path)))
    assert_same_rows([row[:3] for row in rows], query(source, expected_sql))
    assert all(0 <= row[3] <= 1 for row in rows)
    if check_quality:
        _, action_counts, paid, probability = zip(*rows)
        assert (
            compute_roc_auc(paid, probability)
            >= compute_roc_auc(paid, action_counts) + 0.15
        )
        assert PipelineModel.load(
            str(tmp_path / "session_payment_model" / "v0001")
        ).stages


def test_return_model_beats_recency_baseline(spark, shop):
    source, check_quality = shop
    expected_sql = build_query(f"""
        SELECT user_id, {CUTOFF_DATE_SQL} - max(action_date) FILTER (action_date < {CUTOFF_DATE_SQL}) AS idle,
            max(action_date) >= {CUTOFF_DATE_SQL}
        FROM actions WHERE user_id IS NOT NULL GROUP BY 1 HAVING min(action_date) < {CUTOFF_DATE_SQL}
    """)
    rows = rows_of(predictions.user_return_model(spark, source))
    assert_same_rows([row[:3] for row in rows], query(source, expected_sql))
    assert all(0 <= row[3] <= 1 for row in rows)
    if check_quality:
        _, days_idle, returned, probability = zip(*rows)
        assert compute_roc_auc(returned, probability) > 1 - compute_roc_auc(
            returned, days_idle
        )


def test_held_out_week_does_not_leak_into_return_or_recommendation_models(
    spark, medium, tmp_path
):
    def collect_predictions(actions_df):
        returns_df = returning.predict_returns(actions_df, str(tmp_path / "model"))
        probabilities_df = returns_df.select(
            "user_id", F.round("return_probability", 6)
        )
        return rows_of(probabilities_df), rows_of(
            recommendations.recommend_from_history(actions_df)
        )

    actions_df = read_actions(spark, medium)
    assert collect_predictions(actions_df) == collect_predictions(
        actions_df.where("date < '2024-03-25' OR page_id = 1")
    )


def test_held_out_week_does_not_leak_into_payment_next_page_or_traffic_models(
    spark, small, tmp_path
):
    def train_models(actions_df, model_dir):
        probabilities_df = payment.predict_payments(
            actions_df, read_users(spark, small), str(model_dir / "pay")
        )
        next_page.predict_next_pages(actions_df, str(model_dir / "pages"))
        forecast_df = traffic.forecast_traffic(actions_df).drop("actual_count")
        weights = (
            PipelineModel.load(str(model_dir / "pay" / "v0001")).stages[-1].coefficients
        )
        assert not probabilities_df.isEmpty()
        return (
            rows_of(spark.read.parquet(str(model_dir / "pages"))),
            rows_of(forecast_df),
            weights,
        )

    actions_df = read_actions(spark, small)
    session_start = (
        F.min("action_time").over(Window.partitionBy("session_id")).cast("string")
    )
    overrides = {"page_id": lit(1), "city_id": lit(1), "pay_category_ids": lit(None)}
    altered_df = actions_df.withColumns(
        {
            k: when(session_start >= "2024-03-25", v).otherwise(col(k))
            for k, v in overrides.items()
        }
    )
    *expected, expected_weights = train_models(actions_df, tmp_path / "usual")
    *actual, actual_weights = train_models(altered_df, tmp_path / "altered")
    assert actual == expected and np.allclose(
        actual_weights.toArray(), expected_weights.toArray()
    )


def test_return_label_spans_full_week_with_short_history(actions_of, tmp_path):
    # Every user visits every sixth day, so a shorter label window would have no positive labels.
    log = [
        make_action("s", day * 86_400, user_id=user)
        for user in range(200)
        for day in (0, 6, 12, 15)
    ]
    rows = returning.predict_returns(actions_of(log), str(tmp_path)).collect()
    assert all(row.returned and row.return_probability > 0.9 for row in rows)


def test_return_model_falls_back_to_recency_without_full_training_week(
    actions_of, tmp_path
):
    log = [make_action("s", day * 86_400, user_id=day) for day in (0, 1, 2, 9)]
    rows = (
        returning.predict_returns(actions_of(log), str(tmp_path))
        .sort("days_idle")
        .collect()
    )
    assert (
        rows[0].return_probability
        > rows[1].return_probability
        > rows[2].return_probability
    )


def test_next_page_model_beats_first_order_markov_baseline(spark, shop):
    source, check_quality = shop
    trigrams_sql = build_query(f"""
        SELECT lag(page_id) OVER (PARTITION BY session_id ORDER BY place), page_id, next_page,
            next_t >= {CUTOFF_DATE_SQL}
        FROM paths QUALIFY next_page IS NOT NULL
    """)
    train_counts = defaultdict(Counter)
    held_out_counts = defaultdict(Counter)
    for previous, current, following, is_held_out in query(source, trigrams_sql):
        if not is_held_out:
            train_counts[current][following] += 1
        elif previous is not None:
            held_out_counts[previous, current][following] += 1
    rows = predictions.next_page_model(spark, source).collect()
    assert len(rows) == len(held_out_counts)
    baseline_hits = 0
    for previous, current, examples, pages, hits in rows:
        outcomes = held_out_counts[previous, current]
        assert len(set(pages)) == len(pages) == min(3, len(train_counts[current]))
        assert (examples, hits) == (
            outcomes.total(),
            sum(outcomes[page] for page in pages),
        )
        baseline_hits += sum(
            outcomes[page] for page, _ in train_counts[current].most_common(3)
        )
    if check_quality:
        assert sum(row.hit_count for row in rows) > 1.03 * baseline_hits


def test_recommendations_exclude_seen_products_and_beat_popularity_baseline(
    spark, shop
):
    source, check_quality = shop
    clicks_sql = build_query(f"""
        SELECT DISTINCT user_id, click_product_id, action_date >= {CUTOFF_DATE_SQL} FROM actions
        WHERE user_id IS NOT NULL AND click_product_id IS NOT NULL AND action_date IS NOT NULL
    """)
    history = defaultdict(set)
    held_out = defaultdict(set)
    recommended = defaultdict(list)
    for user, product, is_held_out in query(source, clicks_sql):
        (held_out if is_held_out else history)[user].add(product)
    popularity = Counter(
        product for products in history.values() for product in products
    )
    popular = sorted(popularity, key=lambda product: (-popularity[product], product))
    for user, *row in sorted(
        predictions.product_recommendations(spark, source).collect()
    ):
        recommended[user].append(row)
    assert recommended.keys() <= history.keys()
    hits = baseline_hits = 0
    for user, seen in history.items():
        ranks, products, scores = (
            map(list, zip(*recommended[user])) if recommended[user] else ([], [], [])
        )
        assert ranks == list(range(1, min(10, len(popular) - len(seen)) + 1))
        assert len(set(products) - seen) == len(products) and all(
            map(popularity.get, products)
        )
        assert scores == sorted(scores, reverse=True)
        hits += len(held_out[user] & set(products))
        unseen = [
            product for product in popular[: len(seen) + 10] if product not in seen
        ]
        baseline_hits += len(held_out[user] & set(unseen[:10]))
    if check_quality:
        assert hits > 1.5 * baseline_hits


def test_popular_product_is_recommended_across_categories(actions_of):
    def make_click(user, category, product):
        return make_action(
            "s", 0, user_id=user, click_category_id=category, click_product_id=product
        )

    log = [
        *(make_click(user, 1, 0) for user in range(50)),
        *(make_click(n, 2, n) for n in range(50, 80)),
    ]
    top_ranked_df = recommendations.recommend(actions_of(log)).where(
        "user_id >= 50 AND product_rank = 1"
    )
    assert rows_of(top_ranked_df.groupBy("product_id").count()) == [(0, 30)]


def test_forecast_ignores_one_off_spike(spark):
    history_df = spark.range(21 * 24).selectExpr(
        "explode(array(1, 2)) AS city_id",
        "id AS hour",
        "if(id = 100, 50000, 10) AS count",
    )
    forecasts = [
        row.forecast_count
        for row in traffic.forecast(history_df, first_day=21).collect()
    ]
    assert forecasts == pytest.approx([10] * 2 * 168, abs=1)


@pytest.mark.parametrize("period", [24, 168], ids=["daily", "weekly"])
def test_forecast_reproduces_seasonal_peaks_per_city(spark, period):
    count_expr = f"if(city_id = 1 AND hour % {period} = 20, 1000, 10)"
    hours_df = spark.range(21 * 24).selectExpr(
        "explode(array(1, 2)) AS city_id", "id AS hour"
    )
    forecast_df = traffic.forecast(
        hours_df.selectExpr("*", f"{count_expr} AS count"), first_day=21
    )
    assert (
        forecast_df.where(f"abs(forecast_count - {count_expr}) < 0.01").count()
        == 2 * 168
    )


def test_forecast_uses_full_history(spark):
    history_df = spark.range(120 * 24).selectExpr(
        "explode(if(id < 60 * 24, array(1, 2), array(1))) AS city_id",
        "id AS hour",
        "10 AS count",
    )
    means = dict(
        traffic.forecast(history_df, 120)
        .groupBy("city_id")
        .avg("forecast_count")
        .collect()
    )
    assert means[1] == pytest.approx(10) and 4 < means[2] < 8


def test_forecast_beats_seasonal_naive_baseline(spark, shop):
    source, check_quality = shop
    expected_sql = build_query(
        """
        SELECT g.city_id, g.hour, coalesce(now.n, 0), coalesce(earlier.n, 0) FROM grid g
        LEFT JOIN hours now USING (city_id, hour)
        LEFT JOIN hours earlier
            ON earlier.city_id = g.city_id AND earlier.hour = g.hour - INTERVAL 168 HOUR
        """,
        hours="""
        SELECT city_id, date_trunc('hour', t) AS hour, count(*) AS n FROM actions GROUP BY 1, 2
        """,
        grid=f"""
        SELECT city_id, {CUTOFF_DATE_SQL} + to_hours(unnest(range(168))) AS hour
        FROM (SELECT DISTINCT city_id FROM hours WHERE city_id IS NOT NULL AND hour < {CUTOFF_DATE_SQL})
        """,
    )
    rows = rows_of(predictions.hourly_traffic_forecast(spark, source))
    assert_same_rows([row[:4] for row in rows], query(source, expected_sql))
    assert all(row[4] >= 0 for row in rows)
    if check_quality:
        actual, last_week, forecast = np.array([row[2:] for row in rows]).T
        assert np.linalg.norm(forecast - actual) < 0.8 * np.linalg.norm(
            last_week - actual
        )


def test_session_clusters_have_lower_inertia_than_duration_baseline(
    spark, shop, tmp_path
):
    source, check_quality = shop
    expected_sql = build_query("""
        SELECT sid, date_diff('second', min(t), max(t)), count(keyword), count(click_category_id),
            count(order_category_ids), count(pay_category_ids)
        FROM actions WHERE sid IS NOT NULL GROUP BY sid HAVING count(t) > 0
    """)
    rows = rows_of(predictions.session_clusters(spark, source, str(tmp_path)))
    assert_same_rows([row[:6] for row in rows], query(source, expected_sql))
    centres = sorted(
        spark.read.parquet(str(tmp_path / "session_cluster_centres")).collect()
    )
    assert {cluster: size for cluster, _, size in centres} == Counter(
        row[6] for row in rows
    )
    if check_quality:
        rows.sort(key=lambda row: (row[1], row[0]))
        points = np.log1p([row[1:6] for row in rows])
        labels = np.array([row[6] for row in rows])
        distances = (
            (points[:, None] - np.array([row.centre for row in centres])) ** 2
        ).sum(axis=2)
        baseline_inertia = sum(
            group.var(axis=0).sum() * len(group) for group in np.array_split(points, 6)
        )
        assert len(centres) == 6 and (distances.argmin(axis=1) == labels).mean() >= 0.97
        assert distances[np.arange(len(labels)), labels].sum() < 0.9 * baseline_inertia


def test_every_clicked_product_has_unit_norm_embedding(spark, odd, idle):
    expected_sql = build_query("""
        SELECT click_product_id, count(DISTINCT sid) FROM actions
        WHERE sid IS NOT NULL AND t IS NOT NULL AND click_product_id IS NOT NULL GROUP BY 1
    """)
    for source in (odd, idle):
        rows = rows_of(predictions.product_embeddings(spark, source))
        assert_same_rows([row[:2] for row in rows], query(source, expected_sql))
        assert all(np.linalg.norm(row[2]) == pytest.approx(1, 1e-5) for row in rows)


def test_embeddings_predict_consecutive_product_clicks(spark, medium):
    embeddings_df = embeddings.embed_products(
        read_actions(spark, medium).where("date < '2024-03-25'")
    )
    vectors = {
        product: np.array(vector) for product, _, vector in embeddings_df.collect()
    }
    held_out_sql = build_query("""
        SELECT DISTINCT click_product_id, lead(click_product_id) OVER (PARTITION BY sid ORDER BY t)
        FROM actions WHERE date >= '2024-03-25' AND sid IS NOT NULL AND click_product_id IS NOT NULL
    """)
    transitions = [
        (a, b)
        for a, b in query(medium, held_out_sql)
        if a != b and {a, b} <= vectors.keys()
    ]
    negative_samples = random.Random(1).sample(
        [b for _, b in transitions], len(transitions)
    )
    pairs = [
        *transitions,
        *((a, b) for (a, _), b in zip(transitions, negative_samples)),
    ]
    similarities = [vectors[a] @ vectors[b] for a, b in pairs]
    assert (
        compute_roc_auc(np.arange(len(pairs)) < len(transitions), similarities) > 0.75
    )
    product = min(vectors)
    candidates = vectors.keys() - {product}
    nearest = sorted(
        candidates, key=lambda candidate: -vectors[candidate] @ vectors[product]
    )
    actual = embeddings.find_similar_products(embeddings_df, product, limit=3).collect()
    assert [row.product_id for row in actual] == nearest[:3]


def test_slow_long_running_bot_gets_high_anomaly_score(spark, medium, actions_of):
    # A synthetic session that clicks every 45 seconds for four hours, far below any rate threshold.
    bot_log = [
        make_action("steady", ts, click_category_id=1) for ts in range(0, 4 * 3600, 45)
    ]
    scores_df = anomalies.score_sessions(
        read_actions(spark, medium).unionByName(actions_of(bot_log))
    )
    top_anomalies = scores_df.orderBy(desc("anomaly_score")).take(10)
    assert "steady" in [row.session_id for row in top_anomalies]
    assert (
        top_anomalies[0].step_length == scores_df.agg(F.max("step_length")).first()[0]
    )


def test_every_session_has_finite_anomaly_score(spark, odd, idle):
    for source in (odd, idle):
        rows = rows_of(predictions.session_anomaly_scores(spark, source))
        expected_sql = build_query("SELECT session_id, step_length FROM sessions")
        assert_same_rows([row[:2] for row in rows], query(source, expected_sql))
        assert all(
            0 <= score < 1000 and feature in anomalies.FEATURES
            for *_, score, feature in rows
        )


def test_als_factors_are_sent_only_to_neighbour_category_block(actions_of, monkeypatch):
    training_dfs = []
    original_fit = embeddings.ALS.fit
    monkeypatch.setattr(embeddings, "parallelism", lambda df: 4)
    monkeypatch.setattr(
        embeddings.ALS,
        "fit",
        lambda *args: training_dfs.append(args[1]) or original_fit(*args),
    )
    log = [
        make_action(
            f"s{product // 5}",
            product,
            click_product_id=product,
            click_category_id=category,
        )
        for product, category in enumerate([7] * 5 + [None] * 5 + [2] * 5 + [9] * 5)
    ]
    embeddings_df = embeddings.embed_products(actions_of(log))
    assert sorted(row[:2] for row in rows_of(embeddings_df)) == [
        (product, 1) for product in range(20)
    ]
    assert training_dfs[0].selectExpr("user", "item % 4").distinct().count() == 20
