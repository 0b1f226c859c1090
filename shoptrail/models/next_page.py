"""Next-page prediction using a second-order Markov model with a first-order fallback."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from shoptrail.functions.clock import DAY
from shoptrail.models.training import find_holdout_cutoff
from shoptrail.operators import paths
from shoptrail.operators.actions import drop_nulls, sums
from shoptrail.operators.ordering import top_per_group, with_neighbours
from shoptrail.sources.outputs import write_table
from shoptrail.sources.scratch import materialize

CONTEXT = ["previous_page", "current_page"]
# Smoothing strength: the first-order distribution counts as this many examples of a context.
PRIOR_EXAMPLES = 30


def examples(actions: DataFrame) -> DataFrame:
    """Build page-view trigrams with the third view's timestamp (``at``) and a ``count``.

    ``previous_page`` is null at the start of a path. Consecutive views of the same page produce
    three kinds of trigram: entry, repeat and exit.
    """
    offsets = {
        "before": ("page_id", -1),
        "after": ("page_id", 1),
        "after_ts": ("ts", 1),
    }
    trigrams_sql = """stack(3,
        before, page_id, ts, least(views - 1, 1),
        page_id, page_id, ts, views - 2,
        if(views = 1, before, page_id), after, after_ts, 1L
    ) AS (previous_page, next_page, at, count)"""
    return (
        with_neighbours(
            paths.get_sliced_views(actions), ["session_id"], paths.PATH_ORDER, offsets
        )
        .selectExpr("page_id AS current_page", trigrams_sql)
        .filter("count > 0 AND next_page IS NOT NULL")
    )


def fit(history: DataFrame, top_k: int = 3) -> DataFrame:
    """Compute the top ``predicted_pages`` per context; null ``previous_page`` is the fallback."""
    page_total = F.sum("count").over(Window.partitionBy("current_page"))
    first_order_probs = (
        history.groupBy("current_page", "next_page")
        .agg(*sums("count"))
        .select("current_page", "next_page", (col("count") / page_total).alias("share"))
    )
    top_next_pages = top_per_group(
        first_order_probs,
        ["current_page"],
        [desc("share"), "next_page"],
        top_k,
        "place",
    ).drop("place")
    trigram_counts = drop_nulls(history, "previous_page").select(
        *CONTEXT, "next_page", "count"
    )
    contexts = history.selectExpr(
        "explode(array(previous_page, NULL)) AS previous_page", "current_page"
    ).distinct()
    scored = (
        trigram_counts.join(first_order_probs, ["current_page", "next_page"])
        .unionByName(
            contexts.join(top_next_pages, "current_page"), allowMissingColumns=True
        )
        .groupBy(*CONTEXT, "next_page")
        .agg(expr(f"nvl(sum(count), 0) + {PRIOR_EXAMPLES} * max(share) AS score"))
    )
    ranked_pages = "sort_array(collect_list(struct(place, next_page))).next_page AS predicted_pages"
    return (
        top_per_group(scored, CONTEXT, [desc("score"), "next_page"], top_k, "place")
        .groupBy(*CONTEXT)
        .agg(expr(ranked_pages))
    )


def predict(model: DataFrame, contexts: DataFrame) -> DataFrame:
    """Add ``predicted_pages`` to each context row, using an empty array for unseen pages."""
    fallback = model.filter("previous_page IS NULL").selectExpr(
        "current_page", "predicted_pages AS usual_pages"
    )
    return (
        contexts.join(model, CONTEXT, "left")
        .join(fallback, "current_page", "left")
        .withColumn(
            "predicted_pages", expr("coalesce(predicted_pages, usual_pages, array())")
        )
        .drop("usual_pages")
    )


def predict_next_pages(actions: DataFrame, model_path: str) -> DataFrame:
    """Train on views before the holdout week, save the model, and evaluate it on the holdout."""
    actions, cutoff = find_holdout_cutoff(actions)
    trigram_counts = materialize(
        examples(actions)
        .groupBy(*CONTEXT, "next_page", (col("at") >= cutoff * DAY).alias("held_out"))
        .agg(*sums("count"))
    )
    model = write_table(fit(trigram_counts.filter("NOT held_out")), model_path)
    return (
        predict(model, trigram_counts.filter("held_out AND previous_page IS NOT NULL"))
        .groupBy(*CONTEXT, "predicted_pages")
        .agg(
            expr("sum(count) AS example_count"),
            expr(
                "sum(if(array_contains(predicted_pages, next_page), count, 0)) AS hit_count"
            ),
        )
        .select(*CONTEXT, "example_count", "predicted_pages", "hit_count")
    )
