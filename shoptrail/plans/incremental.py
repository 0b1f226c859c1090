"""Incrementally updated tables that don't reprocess earlier loads.

A scheduler calls ``merge`` with each new load and its id, and periodically calls ``compact`` on
the table. The two jobs backfill the tables from an existing log in the same way.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoptrail.functions.clock import parse_date
from shoptrail.operators import categories, sessions
from shoptrail.operators.actions import (
    drop_nulls,
    action_type_counts,
    parse_actions,
    sums,
)
from shoptrail.sources.loads import LoadTable
from shoptrail.sources.outputs import content_digest
from shoptrail.sources.scratch import resolve_output_folder
from shoptrail.sources.tables import read_log


class SessionSummaries:
    """The ``session_summary`` table: one row per session across all merged loads."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{sessions.SUMMARY_SCHEMA}, order_actions bigint, pay_actions bigint"
        self.table = LoadTable(spark, f"{folder}/session_summary", schema, self._add_up)

    def merge(self, log_df: DataFrame, load_id: str) -> None:
        """Upsert the load's sessions, combining them with any existing summaries."""
        partial_summaries = sessions.summarize(
            parse_actions(log_df), *action_type_counts("order", "pay")
        )
        self.table.add(partial_summaries, load_id)

    @staticmethod
    def _add_up(partial_summaries: DataFrame) -> DataFrame:
        return sessions.combine(
            partial_summaries, *sums("order_actions", "pay_actions")
        )


class DailyCategoryCounts:
    """The ``category_daily`` table: category counts by event date."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"action_day date, {categories.COUNTS_SCHEMA}, late_count bigint, last_filed date"
        path = f"{folder}/category_daily"
        self.table = LoadTable(spark, path, schema, self._add_up, dated_by="action_day")

    def merge(self, log_df: DataFrame, load_id: str) -> None:
        """Add the load's counts to the totals for each event date."""
        actions_df = drop_nulls(parse_actions(log_df), "action_date", "action_time")
        events_df = categories.explode_item_events(actions_df).selectExpr(
            "*",
            "CAST(action_time AS date) AS action_day",
            "int(action_date > action_day) AS late_count",
            "action_date AS last_filed",
        )
        self.table.add(self._add_up(events_df), load_id)

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("action_day", "category_id").agg(
            *sums(*categories.COUNTS, "late_count"),
            F.max("last_filed").alias("last_filed"),
        )


def split_into_loads(log_df: DataFrame, loads: int) -> dict[str, DataFrame]:
    """Split the log into ``loads`` ranges of its ``date`` string; null dates go in the first.

    Each load id includes a content digest, so it changes whenever the load's rows do.
    """
    dates_df = log_df.select("date").distinct().filter(parse_date("date").isNotNull())
    days = sorted(day for (day,) in dates_df.collect()) or [""]
    boundaries = [None, *(days[len(days) * i // loads] for i in range(1, loads)), None]
    date, loads_by_id = col("date"), {}
    for load_number, (start, end) in enumerate(pairwise(boundaries), 1):
        before_end = lit(True) if end is None else date < end
        in_range = (
            before_end | date.isNull()
            if start is None
            else before_end & (date >= start)
        )
        load_df = log_df.filter(in_range)
        loads_by_id[
            f"{load_number}-{load_df.agg(content_digest(load_df)).first()[0]}"
        ] = load_df
    return loads_by_id


def _backfill(
    target: SessionSummaries | DailyCategoryCounts, log_df: DataFrame, loads: int
) -> DataFrame:
    loads_by_id = split_into_loads(log_df, loads)
    if unexpected_ids := target.table.loads() - loads_by_id.keys():
        raise ValueError(
            f"the log has changed or is divided differently, so its loads may overlap those in "
            f"{target.table.path}: {sorted(unexpected_ids)}; merge only the new rows, or use a new output"
        )
    for load_id, load_df in loads_by_id.items():
        target.merge(load_df, load_id)
    target.table.compact()
    return target.table.read()


def session_summary_upsert(
    spark: SparkSession, source: str, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Backfill the session summary table by upserting the log one load at a time.

    An interrupted run resumes where it stopped. An output built from different data is rejected.
    """
    target = SessionSummaries(spark, resolve_output_folder(spark, output))
    return _backfill(target, read_log(spark, source), loads)


def category_daily_restatement(
    spark: SparkSession, source: str, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Backfill daily category counts incrementally, restating earlier days for late-arriving rows.

    An interrupted run resumes where it stopped. An output built from different data is rejected.
    """
    target = DailyCategoryCounts(spark, resolve_output_folder(spark, output))
    return _backfill(target, read_log(spark, source), loads)
