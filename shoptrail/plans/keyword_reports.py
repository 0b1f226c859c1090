"""Search keyword reports."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import keywords, spelling
from shoptrail.plans.inputs import read_actions
from shoptrail.sources.outputs import write_table
from shoptrail.sources.scratch import resolve_output_path, short_lived


def keyword_performance(spark: SparkSession, source: str) -> DataFrame:
    """Report each keyword's search volume and most clicked category."""
    return keywords.compute_keyword_metrics(read_actions(spark, source))


def search_payment_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute payments to keywords with a 7-day lookback: first-touch, last-touch and linear."""
    return keywords.attribution(read_actions(spark, source))


def keyword_corrections(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a did-you-mean table for the case, whitespace and typo variants that filters miss."""
    with short_lived(spark):
        corrections_df = spelling.suggest_corrections(read_actions(spark, source))
        return write_table(
            corrections_df, resolve_output_path(spark, output, "keyword_corrections")
        )
