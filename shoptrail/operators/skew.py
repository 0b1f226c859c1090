"""Join and repartitioning helpers that mitigate data skew from hot keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shoptrail.sources.tables import create_local_dataframe

# Keys are counted per hash bucket, which bounds the size of collected or broadcast key statistics.
_HASH_BUCKETS = 1 << 16
# Lower bound on the target number of rows per salt when splitting a hot bucket.
_MIN_ROWS_PER_SALT = 100
# Sorting or grouping this many log rows takes a few hundred megabytes per task.
ROWS_PER_TASK = 500_000
# Fewer rows than this don't justify the overhead of a separate task.
_MIN_ROWS_PER_TASK = 10_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the Spark session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(
    spark: SparkSession, rows: int, per_task: int | None = None
) -> int:
    """Choose a partition count that uses the available cores and bounds the rows per task.

    The session's shuffle partition count is fixed, and Spark coalesces those partitions by
    compressed size rather than row count.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(rows / _MIN_ROWS_PER_TASK)
    )
    return max(ceil(rows / (per_task or ROWS_PER_TASK)), parallelism, 1)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the planner's size estimate for a table is within the broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def look_up(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread: Sequence[str | Column],
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table that has few rows per key.

    The table is broadcast if it passes :func:`fits_broadcast`. Otherwise the join keys of ``rows``
    are first counted per hash bucket. Buckets larger than half an average partition are salted into
    groups of that size by hashing the ``spread`` columns, and the matching table rows are
    replicated for each salt. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), key, how)
    bucket = pmod(
        xxhash64(col(key).cast(rows.schema[key].dataType)), lit(_HASH_BUCKETS)
    )
    counts = rows.groupBy(bucket.alias("bucket")).count().toArrow().to_pydict()
    threshold = (
        sum(counts["count"]) // (2 * get_shuffle_partitions(rows.sparkSession))
        + _MIN_ROWS_PER_SALT
    )
    hot_buckets = [
        (bucket_id, size // threshold + 1)
        for bucket_id, size in zip(*counts.values())
        if size > threshold
    ]
    if not hot_buckets:
        return rows.join(table, key, how)
    salt_counts = broadcast(
        create_local_dataframe(
            rows.sparkSession, hot_buckets, "_bucket bigint, _lanes bigint"
        )
    )
    num_salts = coalesce("_lanes", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(salt_counts, bucket == col("_bucket"), "left")
        return joined.withColumn("_lane", salt).drop(*salt_counts.columns)

    salted_rows = add_salt(rows, pmod(xxhash64(*spread), num_salts))
    replicated_table = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(replicated_table, [key, "_lane"], how).drop("_lane")


def salted_left_join(
    rows: DataFrame, table: DataFrame, key: str, spread: Sequence[str]
) -> DataFrame:
    """Left join rows whose join key is often null but has no other hot values.

    Null keys never match, so they are salted with the hash of ``spread`` to avoid sending them all
    to one task. Unlike :func:`look_up`, this reads ``rows`` only once.
    """
    salted_rows = rows.withColumn(
        "_lane", when(isnull(key), F.hash(*spread)).otherwise(0)
    )
    # This salt is always 0, but the optimiser would drop an obvious constant from the join keys.
    salted_table = table.withColumn("_lane", pmod(F.hash(key), lit(1)))
    return salted_rows.join(salted_table, [key, "_lane"], "left").drop("_lane")


def detect_hot_keys(
    census: DataFrame, per_task: int | None = None
) -> tuple[Column | None, int]:
    """Return a hot-key predicate and the :func:`choose_partition_count` result for all rows.

    ``census`` holds the key of every row. A key is hot if it is too frequent for one partition.
    Keys are counted per hash bucket, so the predicate also matches the few keys that collide with
    a hot key. It is None if there are no hot keys.
    """
    bucket = pmod(xxhash64(*census.columns), lit(_HASH_BUCKETS))
    counts = census.groupBy(bucket.alias("bucket")).count().toArrow().to_pydict()
    total_rows = sum(counts["count"])
    num_partitions = choose_partition_count(census.sparkSession, total_rows, per_task)
    threshold = (
        total_rows // _HASH_BUCKETS
        + total_rows // (2 * num_partitions)
        + _MIN_ROWS_PER_SALT
    )
    hot_buckets = [
        bucket_id for bucket_id, size in zip(*counts.values()) if size > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None, num_partitions


def repartition_for_grouping(
    rows: DataFrame, keys: Sequence[str], census: DataFrame | None = None
) -> DataFrame:
    """Repartition rows by ``keys`` into partitions of bounded size ahead of a group-by.

    When most keys are unique, map-side aggregation saves nothing and makes each task hold its
    entire input. Keys are therefore counted per hash bucket, and identical rows are pre-aggregated
    only in hot buckets. The added ``copies`` column counts the input rows each row represents.

    If ``rows`` is expensive to compute, pass a ``census`` to count instead. Its columns must be a
    subset of ``keys``, and it must have at least one row for each row in ``rows``.
    """
    is_hot_key, num_partitions = detect_hot_keys(
        rows.select(*keys) if census is None else census
    )
    counted_rows = rows.selectExpr("*", "1L AS copies")
    if is_hot_key is not None:
        pre_aggregated = rows.filter(is_hot_key).groupBy(rows.columns).count()
        counted_rows = counted_rows.filter(~is_hot_key).union(pre_aggregated)
    return counted_rows.repartition(num_partitions, *keys)
