"""Apply deduplication results to the original documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, struct


def row_key(text_hash: Column) -> Column:
    """Build a non-null join key shared only by rows with the same ``doc_id`` and text."""
    return concat_ws(":", text_hash, "doc_id")


def deduplicate_by_key(
    documents: DataFrame, key: Column, keys_to_keep: DataFrame
) -> DataFrame:
    """Return one full row of ``documents`` for each key in the single-column ``keys_to_keep``.

    The deduplication and the join share a single shuffle.
    """
    deduplicated = documents.select(
        key.alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])
    return deduplicated.join(keys_to_keep.toDF("key").distinct(), "key").select("row.*")
