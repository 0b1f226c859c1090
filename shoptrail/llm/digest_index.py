"""Exact deduplication against a persistent index of text digests, using only Spark SQL.

The index is a Parquet table bucketed and sorted by SHA-256. Each batch is reduced to one row per
digest, repartitioned to match the buckets, anti-joined against the index, and appended. The index
itself is never shuffled, so small batches stay cheap even when the index is large.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from shoptrail.llm.survivors import deduplicate_by_key, row_key
from shoptrail.operators.skew import look_up, get_shuffle_partitions
from shoptrail.sources import files
from shoptrail.sources.scratch import materialize


class DigestIndex:
    """A digest index stored at ``path``. Only one application may write to it at a time.

    ``buckets`` sets the bucket count of a new index and defaults to the shuffle partition count.
    An existing index keeps its bucket count and can be reopened from any later session.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        meta_path = f"{path}/_buckets"
        if not files.exists(spark, meta_path):
            files.create_atomically(
                spark, meta_path, str(buckets or get_shuffle_partitions(spark))
            )
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.buckets = int(files.read(spark, meta_path))

    def entries(self) -> DataFrame:
        """Return every indexed ``text_sha256`` with the ``keep_id`` of its retained document."""
        with self._in_catalog() as table:
            return self.spark.table(table)

    def copy_to(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index with one file per bucket, to compact small files or add buckets."""
        target = DigestIndex(self.spark, path, buckets or self.buckets)
        target._append(self.entries())
        return target

    def unknown(self, digests: DataFrame) -> DataFrame:
        """Return the rows that are not yet indexed. Input must be unique on ``text_sha256``."""
        return self._merge(digests, "anti")

    def add(self, documents: DataFrame) -> DataFrame:
        """Index a batch and return the deduplication result for each row.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Texts
        are compared exactly, with null treated as empty. Indexed texts keep their ``keep_id``; new
        texts retain the largest ``doc_id``, or null if all ids are null. ``group_size`` counts rows
        in this batch only, and duplicate rows get the same result. The operation is idempotent:
        re-adding a batch changes neither the index nor the results, so failed runs can be retried.
        """
        digests = materialize(documents.select(col("doc_id").cast("bigint"), _digest()))
        groups = materialize(
            digests.groupBy("text_sha256").agg(
                F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
            )
        )
        self._append(groups.drop("group_size"))
        indexed_groups = self._merge(groups.drop("keep_id"), "inner")
        return look_up(digests, indexed_groups, "text_sha256", ["doc_id"]).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
        )

    def drop_copies(self, documents: DataFrame) -> DataFrame:
        """:meth:`add` a batch and return the retained rows, keeping duplicate rows only once."""
        retained_keys = (
            self.add(documents).filter("kept").select(row_key(col("text_sha256")))
        )
        return deduplicate_by_key(documents, row_key(_digest()), retained_keys)

    def _append(self, entries: DataFrame) -> None:
        with self._in_catalog() as table:
            self.unknown(entries).write.insertInto(table)

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        """Temporarily register the index, since Spark reads bucketing only from the catalog.

        The table is external, so dropping it leaves the files in place.
        """
        table = f"digest_index_{uuid.uuid4().hex}"
        self.spark.sql(
            f"""CREATE TABLE {table} (text_sha256 STRING, keep_id BIGINT) USING parquet
            CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {self.buckets} BUCKETS
            LOCATION :path""",
            {"path": self.path},
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")

    def _merge(self, digests: DataFrame, how: str) -> DataFrame:
        repartitioned = digests.repartition(self.buckets, "text_sha256")
        return repartitioned.join(self.entries().hint("merge"), "text_sha256", how)


def _digest() -> Column:
    return expr("sha2(nvl(text, ''), 256)").alias("text_sha256")
