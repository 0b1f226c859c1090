"""Ingestion of the collector's tab-separated feed into the action table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnull, lit, split, to_date
from pyspark.sql.types import LongType, StructType

from shoptrail.functions.clock import truncate_to_hour, parse_date, parse_timestamp
from shoptrail.functions.text import ID_PATTERN
from shoptrail.sources import files, schemas
from shoptrail.sources.scratch import materialize, short_lived

DELIVERY_COUNTS = (
    "messages",
    "accepted",
    "bad_fields",
    "bad_number",
    "untimed",
    "late",
)

_NULL_MARKER = r"r'\N'"
_MESSAGE_DDL = "message_id bigint, received_at timestamp_ntz"
_LOG_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in schemas.LOG
)
_ACTIONS_SCHEMA = f"{_MESSAGE_DDL}, {_LOG_DDL}, action_date date"
_QUARANTINE_SCHEMA = (
    f"{_MESSAGE_DDL}, payload string, status string, received_date date"
)


def parse_messages(feed: DataFrame) -> DataFrame:
    """Add a validation ``status`` and replace accepted payloads with the parsed log columns."""
    indexed_fields = list(enumerate(schemas.LOG))
    numbers_valid = " AND ".join(
        rf"(fields[{i}] = {_NULL_MARKER} OR fields[{i}] RLIKE r'\A{ID_PATTERN}\z')"
        for i, field in indexed_fields
        if field.dataType == LongType()
    )
    status_expr = f"""
        CASE
            WHEN payload IS NULL OR size(fields) != {len(indexed_fields)} THEN 'bad_fields'
            WHEN {numbers_valid} THEN 'accepted'
            ELSE 'bad_number'
        END AS status
    """
    field_exprs = (
        f"try_cast(nullif(get(if(status = 'accepted', fields, NULL), {i}), {_NULL_MARKER})"
        f" AS {field.dataType.simpleString()}) AS {field.name}"
        for i, field in indexed_fields
    )
    return (
        feed.withColumn("fields", split("payload", "\t"))
        .selectExpr("*", status_expr)
        .withColumn("payload", expr("if(status = 'accepted', NULL, payload)"))
        .selectExpr(*feed.columns, "status", *field_exprs)
    )


class FeedStore:
    """Action and quarantine tables under one folder, together storing each message exactly once.

    Loads are idempotent: incoming messages are deduplicated against the tables themselves, so
    rerunning a completed or interrupted load never creates duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def actions(self) -> DataFrame:
        """Read the accepted messages, partitioned by ``action_date``."""
        return self._read("actions", _ACTIONS_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Read the rejected messages with payload and status, partitioned by ``received_date``."""
        return self._read("quarantine", _QUARANTINE_SCHEMA)

    def messages(self) -> DataFrame:
        """Read all stored messages with their status; log columns are null for rejected ones."""
        accepted = self.actions().withColumn("status", lit("accepted"))
        return accepted.unionByName(self.quarantine(), allowMissingColumns=True).select(
            "message_id", "received_at", "status", *schemas.LOG.names
        )

    def load(self, feed: DataFrame) -> None:
        """Ingest the messages that aren't stored yet."""
        with short_lived(self.spark):
            self.add(self.unseen(feed))

    def unseen(self, feed: DataFrame) -> DataFrame:
        """Return the messages that aren't stored yet, deduplicated and parsed.

        A duplicate has the same partition date and ``received_at`` as its original, so the lookup
        of existing IDs is pruned to the matching date partitions and row groups.
        """
        dates, min_time, max_time = feed.agg(
            collect_set(parse_date(r"substring_index(payload, '\t', 1)")),
            F.min("received_at").cast("string"),
            F.max("received_at").cast("string"),
        ).first()
        bounds = [lit(time).cast("timestamp_ntz") for time in (min_time, max_time)]
        accepted = self.actions().filter(
            isnull("action_date") | col("action_date").isin(dates)
        )
        rejected = self.quarantine().filter(
            col("received_date").between(*map(to_date, bounds))
        )
        existing = accepted.unionByName(rejected, allowMissingColumns=True)
        candidates = existing.filter(col("received_at").between(*bounds))
        new_messages = feed.dropDuplicates(["message_id"]).join(
            candidates, "message_id", "anti"
        )
        return materialize(parse_messages(new_messages))

    def add(self, new_messages: DataFrame) -> None:
        """Append the result of :meth:`unseen` to the action and quarantine tables."""
        dated_df = new_messages.withColumns(
            {
                "action_date": parse_date("date"),
                "received_date": col("received_at").cast("date"),
            }
        )
        self._append("actions", _ACTIONS_SCHEMA, dated_df.filter("status = 'accepted'"))
        self._append(
            "quarantine", _QUARANTINE_SCHEMA, dated_df.filter("status != 'accepted'")
        )

    def _append(self, table: str, schema: str, df: DataFrame) -> None:
        *columns, partition_col = StructType.fromDDL(schema).names
        df.select(*columns, partition_col).hint(
            "rebalance", partition_col
        ).write.parquet(
            f"{self.folder}/{table}", mode="append", partitionBy=partition_col
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{table}"
        paths = [path] if files.exists(self.spark, path) else []
        return self.spark.read.schema(schema).parquet(*paths)


def count_hourly_deliveries(messages: DataFrame) -> DataFrame:
    """Count messages per received hour by status, plus accepted ones that are untimed or late."""
    return (
        messages.withColumn("action_time", parse_timestamp("action_time"))
        .groupBy(truncate_to_hour("received_at").alias("received_hour"))
        .agg(
            expr("count(*) AS messages"),
            *(
                expr(f"count_if(status = '{status}') AS {status}")
                for status in ("accepted", "bad_fields", "bad_number")
            ),
            expr("count_if(status = 'accepted' AND action_time IS NULL) AS untimed"),
            expr("count_if(received_at > action_time + INTERVAL 1 HOUR) AS late"),
        )
    )
