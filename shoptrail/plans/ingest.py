"""Jobs that ingest, validate and normalize the action log."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import quality
from shoptrail.operators.actions import cast_log_columns
from shoptrail.sources.feed import FeedStore
from shoptrail.sources.outputs import write_table
from shoptrail.sources.scratch import resolve_output_folder, resolve_output_path
from shoptrail.sources.tables import read_products, read_table, read_users

INPUT_TABLES = ("user_visit_action", "user_info", "product_info")


def _read_validated_log(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "user_visit_action", check=True)


def register_input_tables(spark: SparkSession, source: str) -> DataFrame:
    """Validate the input tables, register them as temp views and profile their columns."""
    tables = {
        name: read_table(spark, source, name, check=True) for name in INPUT_TABLES
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return reduce(DataFrame.unionByName, map(quality.profile, tables.values(), tables))


def normalize_actions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Cast the log's dates, timestamps and arrays, and write ``typed_actions`` partitioned by date."""
    typed_df = cast_log_columns(_read_validated_log(spark, source))
    return write_table(
        typed_df, resolve_output_path(spark, output, "typed_actions"), "action_date"
    )


def action_quality_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a daily data quality report, and write invalid rows to ``action_quarantine``."""
    log_df = _read_validated_log(spark, source)
    folder = resolve_output_folder(spark, output)
    write_table(quality.get_invalid_rows(log_df), f"{folder}/action_quarantine")
    report_df = quality.count_daily_defects(
        log_df, read_users(spark, source), read_products(spark, source)
    )
    return write_table(report_df, f"{folder}/action_quality_report")


def deduplicate_actions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate redelivered actions and write the result to ``deduplicated_actions``."""
    deduplicated_df = quality.deduplicate(_read_validated_log(spark, source))
    return write_table(
        deduplicated_df, resolve_output_path(spark, output, "deduplicated_actions")
    )


def load_action_feed(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the collector feed into ``actions`` and ``quarantine``, deduplicating messages."""
    store = FeedStore(spark, resolve_output_folder(spark, output))
    store.load(read_table(spark, source, "action_feed", check=True))
    return store.messages().drop("received_at")
