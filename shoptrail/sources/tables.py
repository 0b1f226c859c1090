"""Readers and schema validation for the input tables.

A *source* is either a folder containing ``<table>.parquet`` files or folders, or
``catalog:<database>`` for tables in the session catalog, such as a Hive metastore.
"""

from collections.abc import Iterable, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.sources import files, schemas

_CATALOG_PREFIX = "catalog:"


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


def table_path(source: str, name: str) -> str | None:
    """Return a table's Parquet path, or None for a catalog table."""
    return None if source.startswith(_CATALOG_PREFIX) else f"{source}/{name}.parquet"


def open_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read any table from a source using its stored schema."""
    path = table_path(source, name)
    if path is None:
        return spark.table(f"{source.removeprefix(_CATALOG_PREFIX)}.{name}")
    return spark.read.parquet(path)


def has_table(spark: SparkSession, source: str, name: str) -> bool:
    """Return whether the named table exists in the source."""
    path = table_path(source, name)
    if path is None:
        return spark.catalog.tableExists(
            f"{source.removeprefix(_CATALOG_PREFIX)}.{name}"
        )
    return files.exists(spark, path)


def register_in_catalog(
    spark: SparkSession,
    source: str,
    table_names: Iterable[str],
    database: str | None = None,
) -> str:
    """Register a folder's tables as external tables and return the new catalog source.

    ``database`` defaults to a name derived from the folder path. Raises ValueError if a table is
    already registered for a different location. A catalog source is returned unchanged.
    """
    if source.startswith(_CATALOG_PREFIX):
        return source
    database = database or f"shop_{sha256(source.encode()).hexdigest()[:12]}"
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    for name in table_names:
        table, df = f"{database}.{name}", read_table(spark, source, name, check=True)
        partition_cols = [
            column for column in df.columns if _is_partition_column(df, column)
        ]
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
        )
        location = files.qualify_path(spark, table_path(source, name))
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table} ({df.schema.toDDL()}) USING parquet {partition_clause}
            LOCATION :location COMMENT :location""",
            {"location": location},
        )
        if spark.catalog.getTable(table).description != location:
            raise ValueError(
                f"{table} exists already, and wasn't entered for {location}"
            )
        if partition_cols:
            spark.catalog.recoverPartitions(table)
        spark.catalog.refreshTable(table)
    return f"{_CATALOG_PREFIX}{database}"


def read_table(
    spark: SparkSession, source: str, name: str, check: bool = False
) -> DataFrame:
    """Read a table using its declared schema.

    If ``check`` is set, validate the stored schema first and raise :class:`SchemaMismatch` if it
    differs. Otherwise, columns missing from the Parquet files are read as null.
    """
    schema = schemas.BY_TABLE[name]
    path = table_path(source, name)
    if path is None:
        df = open_table(spark, source, name)
        check_schema(df, name)
        return df.select(schema.names)
    if check:
        check_schema(open_table(spark, source, name), name)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def check_schema(df: DataFrame, name: str) -> None:
    """Raise :class:`SchemaMismatch` listing any declared columns that are missing or mistyped."""
    actual_types, errors = dict(df.dtypes), []
    for field in schemas.BY_TABLE[name]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type and not _is_partition_column(
            df, field.name
        ):
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaMismatch(f"{name}: {'; '.join(errors)}")


def _is_partition_column(df: DataFrame, column: str) -> bool:
    """Return whether ``column`` is a partition column, whose type Spark infers from its values."""
    return any(f"/{column}=" in path for path in df.inputFiles()[:1])


def read_log(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw action log."""
    return read_table(spark, source, "user_visit_action")


def read_users(spark: SparkSession, source: str) -> DataFrame:
    """Read the user accounts."""
    return read_table(spark, source, "user_info")


def read_products(spark: SparkSession, source: str) -> DataFrame:
    """Read the product catalogue."""
    return read_table(spark, source, "product_info")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as parameters.

    Converting through Arrow embeds the rows in the query plan with a known size, whereas a plain
    list would start Python workers on every use.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
