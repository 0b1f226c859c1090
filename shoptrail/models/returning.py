"""Predict whether a user will return within a week from visit recency and frequency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from shoptrail.models.training import (
    HELD_OUT_DAYS,
    find_holdout_cutoff,
    fit_classifier,
    save_version,
    with_probability,
)
from shoptrail.operators.users import get_active_days
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import create_local_dataframe

# Features count days rather than actions, so bot activity rates and duplicate rows have no effect.
FEATURES = {"weeks_idle": "days_idle / 7", "log_active_days": "log1p(active_days)"}
# Synthetic prior: a one-time user from yesterday returns, and one from a month ago doesn't.
_PRIOR_EXAMPLES = [(1, 1, True), (28, 1, False)]


def build_user_history(user_days: DataFrame, cutoff: int) -> DataFrame:
    """Compute recency, frequency and the ``returned`` label for users seen before ``cutoff``."""
    return (
        user_days.withColumn("ago", F.expr(f"{cutoff} - day"))
        .groupBy("user_id")
        .agg(
            F.expr("min(ago) FILTER (WHERE ago > 0) AS days_idle"),
            F.expr("count_if(ago > 0) AS active_days"),
            F.expr("bool_or(ago <= 0) AS returned"),
        )
        .filter("days_idle IS NOT NULL")
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"{expr} AS {name}" for name, expr in FEATURES.items()))


def predict_returns(actions: DataFrame, model_path: str) -> DataFrame:
    """Score every user seen before the holdout week, and save the model.

    Training uses a cutoff one week earlier, so no holdout data leaks into the model and the label
    window is always one week. With a week of history or less, the model is fit on the prior alone.
    """
    actions, cutoff = find_holdout_cutoff(actions)
    user_days = materialize(
        get_active_days(actions).withColumn("day", unix_date("action_date"))
    )
    history = user_days.filter(col("day") < cutoff)
    spark = actions.sparkSession
    prior = create_local_dataframe(
        spark, _PRIOR_EXAMPLES, "days_idle int, active_days int, returned boolean"
    )
    examples = (
        build_user_history(history, cutoff - HELD_OUT_DAYS)
        .drop("user_id")
        .unionByName(prior)
    )
    model = fit_classifier(
        materialize(_with_features(examples)), list(FEATURES), "returned"
    )
    save_version(spark, model, model_path)
    user_features = _with_features(build_user_history(user_days, cutoff))
    return with_probability(model, user_features, "return_probability").select(
        "user_id", "days_idle", "returned", "return_probability"
    )
