"""Idempotent writes of results to plain Parquet tables that any reader can open.

New files are staged next to the table and then moved into place. If they match the existing rows,
they are discarded instead, so rerunning a job uses no extra storage. Output from earlier runs is
never deleted: replaced files are archived in ``_superseded``, next to the table. If a move fails
partway, the previous data is restored.
"""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lower, substring_index, xxhash64
from pyspark.sql.types import StructType

from shoptrail.sources import files


def write_table(
    df: DataFrame, path: str, partition_by: str | None = None, file_rows: int = 0
) -> DataFrame:
    """Overwrite a table with ``df`` and return the stored rows.

    Optionally partition by a column and limit each file to ``file_rows`` rows.
    """
    spark = df.sparkSession

    def read_parquet(folder: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(folder).select(df.columns)

    # Rebalance to get evenly sized files despite partition skew.
    balanced_df = df.hint("rebalance", partition_by) if partition_by else df
    with _staging_folder(spark, path) as staging:
        balanced_df.write.option("maxRecordsPerFile", file_rows).parquet(
            staging, partitionBy=partition_by
        )
        if not files.exists(spark, path):
            files.move(spark, staging, path)
        elif not has_same_rows(read_parquet(staging), read_parquet(path)):
            files.move_all(
                spark,
                [(path, _unique_sibling_path(path, "_superseded")), (staging, path)],
            )
    return read_parquet(path)


def write_parts(df: DataFrame, path: str, parts: Collection[str]) -> None:
    """Overwrite the given parts of a table, clearing any that have no rows in ``df``.

    The ``part`` column assigns each row to a part, stored as the files prefixed ``<part>.``. That
    column isn't written, so the table has exactly the remaining columns, in order.
    """
    spark, data_df = df.sparkSession, df.drop("part")
    with _staging_folder(spark, path) as staging:
        df.write.parquet(staging, partitionBy="part")
        if existing_files := _list_part_files(spark, path, parts):
            staged_df = spark.read.schema(df.schema).parquet(staging)
            if has_same_rows(staged_df, read_parts(spark, path, parts, data_df.schema)):
                return
        archive_path = _unique_sibling_path(path, "_superseded")
        moves = [
            (file, f"{archive_path}/{file.rpartition('/')[2]}")
            for file in existing_files
        ]
        for file in files.glob(spark, f"{staging}/part=*/*.parquet"):
            folder, filename = file.split("/")[-2:]
            moves.append((file, f"{path}/{folder.removeprefix('part=')}.{filename}"))
        files.move_all(spark, moves)
    if not files.glob(spark, f"{path}/*.parquet"):
        # Write an empty file so readers can still infer the schema.
        data_df.limit(0).write.parquet(path, mode="append")


def read_parts(
    spark: SparkSession, path: str, parts: Collection[str], schema: StructType
) -> DataFrame:
    """Read the given parts written by :func:`write_parts`, appending a ``part`` column."""
    df = spark.read.schema(schema).parquet(*_list_part_files(spark, path, parts))
    return df.withColumn("part", substring_index("_metadata.file_name", ".", 1))


def content_digest(df: DataFrame) -> Column:
    """Build an aggregate expression for an order-independent checksum that includes duplicates."""
    hash_inputs = [
        expr for name in df.columns for expr in (xxhash64(name), isnull(name))
    ]
    hash_sum = F.sum(xxhash64(*hash_inputs).cast("decimal(28, 0)"))
    return lower(F.hex(xxhash64(count("*"), hash_sum)))


def has_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Compare two DataFrames by :func:`content_digest`, without shuffling their rows."""
    digests = (
        left.agg(content_digest(left)).union(right.agg(content_digest(left))).collect()
    )
    return digests[0] == digests[1]


def _list_part_files(
    spark: SparkSession, path: str, parts: Collection[str]
) -> list[str]:
    return files.glob(spark, f"{path}/{{{','.join(parts)}}}.*.parquet") if parts else []


def _unique_sibling_path(path: str, subfolder: str) -> str:
    parent, _, table = path.rpartition("/")
    return f"{parent or '.'}/{subfolder}/{table}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _staging_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique staging path next to a table, and delete anything left there on exit."""
    staging = _unique_sibling_path(path, "_staging")
    try:
        yield staging
    finally:
        fs, hadoop_path = files.get_fs_and_path(spark, staging)
        fs.delete(hadoop_path, True)
