"""Did-you-mean suggestions based on more popular keywords at edit distance one."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    regexp_replace,
    translate,
    trim,
    when,
)

from shoptrail.operators.actions import drop_nulls
from shoptrail.operators.ordering import with_global_row_number
from shoptrail.operators.skew import look_up
from shoptrail.sources.scratch import materialize


def suggest_corrections(actions: DataFrame) -> DataFrame:
    """Return each keyword with its normalized ``plain_form`` and any more popular ``suggestion``.

    Normalization lowercases ASCII letters and collapses and trims whitespace. The suggestion is the
    most searched normalized form reachable by inserting, deleting or replacing one character, with
    ties broken in lexicographic order. An empty form gets no suggestion and is never suggested.
    """
    lowercased = translate("search_keyword", ascii_uppercase, ascii_lowercase)
    keywords = materialize(
        drop_nulls(actions, "search_keyword")
        .groupBy("search_keyword")
        .agg(count("*").alias("search_count"))
        .withColumn(
            "plain_form", trim(regexp_replace(lowercased, "[\t-\r \u3000]+", " "))
        )
    )
    form_counts = keywords.groupBy("plain_form").agg(
        F.sum("search_count").alias("form_count")
    )
    ranked_forms = materialize(
        with_global_row_number(form_counts, [desc("form_count"), "plain_form"], "rank")
    )
    best_matches = materialize(
        ranked_forms.join(_best_within_one_edit(ranked_forms), "rank", "left")
    )
    candidates = ranked_forms.toDF("suggestion", "suggestion_count", "best")
    is_more_popular = col("suggestion_count") > col("form_count")
    suggestions = look_up(best_matches, candidates, "best", ["rank"], "left").select(
        "plain_form",
        "form_count",
        *(
            when(is_more_popular, col(name)).alias(name)
            for name in ("suggestion", "suggestion_count")
        ),
    )
    return look_up(keywords, suggestions, "plain_form", ["search_keyword"]).select(
        *keywords.columns, *suggestions.columns[1:]
    )


def _best_within_one_edit(ranked_forms: DataFrame) -> DataFrame:
    """Map each non-empty form's ``rank`` to the ``best`` rank within one edit, including its own.

    A *pattern* is a form with a wildcard replacing one character or inserted at one position. Two
    forms are within one edit exactly when they share a pattern, so the minimum rank per pattern is
    enough and no pairs are generated. A pattern matches at most one form per character of the
    alphabet. It is keyed by cumulative hashes of its prefix and suffix, which keeps the work linear
    in keyword length.
    """
    characters_expr = (
        "posexplode(array_append(split(plain_form, ''), '')) AS (at, letter)"
    )
    form_window = Window.partitionBy("rank").orderBy("at")
    return (
        ranked_forms.filter("plain_form != ''")
        .selectExpr("rank", characters_expr)
        .withColumn("last", F.max("at").over(Window.partitionBy("rank")))
        .selectExpr(
            "rank",
            "at",
            "xxhash64(at, letter) AS a",
            "xxhash64(last - at, letter) AS b",
        )
        .withColumn("head", bit_xor("a").over(form_window).bitwiseXOR(col("a")))
        .withColumn("rest", bit_xor("b").over(form_window.orderBy(desc("at"))))
        .selectExpr("rank", "head", "explode(array(rest, rest ^ b)) AS tail")
        .withColumn("best", F.min("rank").over(Window.partitionBy("head", "tail")))
        .groupBy("rank")
        .agg(F.min("best").alias("best"))
    )
