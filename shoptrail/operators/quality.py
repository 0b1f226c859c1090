"""Data quality for the raw tables: column profiling, validation and deduplication."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    expr,
    isnull,
    when,
)

from shoptrail.functions.clock import parse_date, parse_timestamp
from shoptrail.functions.text import has_skipped_token
from shoptrail.operators.actions import drop_nulls
from shoptrail.operators.skew import repartition_for_grouping
from shoptrail.sources import schemas
from shoptrail.sources.tables import create_local_dataframe

QUALITY_METRICS = (
    "row_count",
    "no_session",
    "no_user",
    "unknown_user",
    "unknown_product",
    "no_page",
    "bad_time",
    "late",
    "bad_list",
    "extra_copies",
)


def profile(table: DataFrame, name: str) -> DataFrame:
    """Return one row per column with its null and exact distinct counts and string length stats."""
    stack_args = ", ".join(
        f"{position}, CAST(`{column}` AS string)"
        for position, column in enumerate(table.columns, 1)
    )
    column_stats = (
        table.selectExpr(
            f"stack({len(table.columns)}, {stack_args}) AS (column_no, value)"
        )
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr("sum(if(value = '', count, 0)) AS empty_count"),
            expr("max(length(value)) AS max_length"),
        )
    )
    column_metadata = create_local_dataframe(
        table.sparkSession,
        [
            (name, column, position, dtype == "string")
            for position, (column, dtype) in enumerate(table.dtypes, 1)
        ],
        "table_name string, column_name string, column_no int, is_text boolean",
    )
    count_columns = ["row_count", "null_count", "distinct_count"]
    return (
        column_metadata.join(broadcast(column_stats), "column_no", "left")
        .fillna(0, [*count_columns, "empty_count"])
        .selectExpr(
            "table_name",
            "column_name",
            "column_no",
            *count_columns,
            "if(is_text, empty_count, NULL) AS empty_count",
            "if(is_text, max_length, NULL) AS max_length",
        )
    )


def _rejection_conditions() -> dict[str, Column]:
    """Return the conditions that make a row invalid, keyed by rejection reason."""
    return {
        "no_session": expr("coalesce(session_id, '') = ''"),
        "bad_time": parse_timestamp("action_time").isNull(),
        "bad_list": reduce(
            Column.__or__, map(has_skipped_token, schemas.ID_LIST_COLUMNS)
        ),
    }


def get_invalid_rows(log: DataFrame) -> DataFrame:
    """Return raw rows with no session, an invalid time or a malformed list, adding ``reasons``."""
    reasons = array(
        *(when(condition, name) for name, condition in _rejection_conditions().items())
    )
    return log.filter(
        reduce(Column.__or__, _rejection_conditions().values())
    ).withColumn("reasons", array_compact(reasons))


def count_daily_defects(
    log: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute ``QUALITY_METRICS`` per date, grouping all rows without a valid date under null."""
    defect_conditions = {
        **_rejection_conditions(),
        "no_user": isnull("user_id"),
        "no_page": isnull("page_id"),
        "late": parse_timestamp("action_time").cast("date") < parse_date("date"),
    }
    row_metrics = (
        repartition_for_grouping(log.select(schemas.LOG.names), schemas.LOG.names)
        .groupBy(*schemas.LOG.names)
        .agg(F.sum("copies").alias("count"))
        .select(
            "date",
            expr("count AS row_count"),
            expr("count - 1 AS extra_copies"),
            *(
                when(condition, col("count")).alias(name)
                for name, condition in defect_conditions.items()
            ),
        )
    )
    unknown_users = _count_unknown_ids(
        log, "user_id", users.select("user_id"), "unknown_user"
    )
    unknown_products = _count_unknown_ids(
        log, "click_product_id", products.select("product_id"), "unknown_product"
    )
    return (
        row_metrics.unionByName(unknown_users, allowMissingColumns=True)
        .unionByName(unknown_products, allowMissingColumns=True)
        .groupBy(parse_date("date").alias("action_date"))
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in QUALITY_METRICS))
    )


def _count_unknown_ids(
    log: DataFrame, id_column: str, known_ids: DataFrame, name: str
) -> DataFrame:
    """Count rows per date for each id missing from ``known_ids``.

    Aggregating before the anti join reduces a hot key to one row per date.
    """
    return (
        drop_nulls(log, id_column)
        .groupBy("date", id_column)
        .agg(count("*").alias(name))
        .join(known_ids.toDF(id_column), id_column, "anti")
        .drop(id_column)
    )


def deduplicate(log: DataFrame) -> DataFrame:
    """Deduplicate on all columns but ``date``, keeping the earliest date and a ``copies`` count."""
    dedup_keys = [name for name in schemas.LOG.names if name != "date"]
    return (
        repartition_for_grouping(log.select(schemas.LOG.names), dedup_keys)
        .groupBy(*dedup_keys)
        .agg(F.min("date").alias("date"), F.sum("copies").alias("copies"))
        .select(*schemas.LOG.names, "copies")
    )
