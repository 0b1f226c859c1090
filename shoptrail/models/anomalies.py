"""Session anomaly scoring, to detect bots that stay below any rate limit.

Normal sessions are modelled by the mean and covariance of their features, and a session's score is
its Mahalanobis distance from that distribution. The model is refitted without the top outliers, so
bots can't skew the baseline and appear normal.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.functions.clock import HOUR
from shoptrail.operators.actions import ACTION_TYPES, drop_nulls, sums
from shoptrail.operators.ordering import with_time_slice, with_neighbours
from shoptrail.sources.scratch import materialize

# Ratios and variances are smoothed towards typical values, so a few actions can't make an outlier.
FEATURES = {
    "depth": "ln(step_length)",
    "duration": "log1p(visit_length)",
    "stamina": "log1p(active_hours)",
    "pace": "(log_pauses + 5 * ln(15)) / (pauses + 5)",
    "irregularity": "ln((pause_variance * pauses + 5) / (pauses + 5)) / 2",
    "searching": "(search_actions + 1) / (step_length + 10)",
    "clicking": "(click_actions + 4) / (step_length + 10)",
    "ordering": "log1p(order_actions)",
    "paying": "log1p(pay_actions)",
}
INLIER_FRACTION = 0.99
# Added to every variance, so a near-constant feature can't dominate the score.
_MIN_VARIANCE = 0.01


def build_session_features(actions: DataFrame) -> DataFrame:
    """Compute ``step_length``, ``visit_length`` and ``FEATURES`` for each session."""
    count_cols = [
        "step_length",
        *(f"{action_type}_actions" for action_type in ACTION_TYPES),
    ]
    action_flags = drop_nulls(actions, "session_id").selectExpr(
        "session_id",
        "ts",
        "1 AS step_length",
        *(
            f"nvl2({column}, 1, 0) AS {action_type}_actions"
            for action_type, column in ACTION_TYPES.items()
        ),
    )
    sliced_df = with_time_slice(action_flags, count_cols)
    is_new_hour = f"NOT floor(ts / {HOUR}) <=> floor(previous_ts / {HOUR})"
    return (
        with_neighbours(sliced_df, ["session_id"], ["ts"], {"previous_ts": ("ts", -1)})
        .withColumn("log_pause", F.expr("ln(ts - previous_ts)"))
        .groupBy("session_id")
        .agg(
            *sums(*count_cols),
            F.expr("nvl(max(ts) - min(ts), 0) AS visit_length"),
            F.expr(f"count_if({is_new_hour}) AS active_hours"),
            F.expr("count(log_pause) AS pauses"),
            F.expr("nvl(sum(log_pause), 0) AS log_pauses"),
            F.expr("nvl(var_pop(log_pause), 0) AS pause_variance"),
        )
        .selectExpr(
            "session_id",
            "step_length",
            "visit_length",
            *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
        )
    )


def score_sessions(actions: DataFrame) -> DataFrame:
    """Compute each session's ``anomaly_score`` and most anomalous feature (``oddest_trait``)."""
    features = materialize(build_session_features(actions))
    initial_scores = _score_against_reference(features, like=features)
    quantiles = initial_scores.approxQuantile("anomaly_score", [INLIER_FRACTION], 0.001)
    inliers = initial_scores.filter(col("anomaly_score") <= max(quantiles, default=0))
    return _score_against_reference(features, like=inliers).drop(*FEATURES)


def _score_against_reference(features: DataFrame, like: DataFrame) -> DataFrame:
    """Score sessions against the mean and covariance of the reference sessions in ``like``."""
    num_features = len(FEATURES)
    moments = like.selectExpr(
        *(f"nvl(avg({name}), 0)" for name in FEATURES),
        *(
            f"nvl(avg({a} * {b}), 0)"
            for a, b in combinations_with_replacement(FEATURES, 2)
        ),
    ).first()
    mean = np.array(moments[:num_features])
    second_moments = np.zeros((num_features, num_features))
    second_moments[np.triu_indices(num_features)] = moments[num_features:]
    second_moments += np.triu(second_moments, 1).T
    covariance = (
        second_moments - np.outer(mean, mean) + _MIN_VARIANCE * np.eye(num_features)
    )
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    centred_exprs = [
        f"({name} - {feature_mean:.17e})" for name, feature_mean in zip(FEATURES, mean)
    ]
    whitened_exprs = (
        " + ".join(
            f"{weight:.17e} * {expr}" for weight, expr in zip(weights, centred_exprs)
        )
        for weights in whitening
    )
    z_score_exprs = (
        f"struct(abs({expr}) / {stddev:.17e} AS size, '{name}' AS name)"
        for name, expr, stddev in zip(
            FEATURES, centred_exprs, np.sqrt(covariance.diagonal())
        )
    )
    return features.selectExpr(
        "*",
        f"sqrt({' + '.join(f'pow({expr}, 2)' for expr in whitened_exprs)}) AS anomaly_score",
        f"greatest({', '.join(z_score_exprs)}).name AS oddest_trait",
    )
