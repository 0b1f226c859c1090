"""JDBC storage for tasks and results."""

import threading
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from shoptrail.sources.scratch import is_local

# Spark config prefix for JDBC options such as url, driver, user and password.
SETTING_PREFIX = "spark.shoptrail.jdbc."
# Placeholder that resolves to the URL in the Spark config.
CONFIGURED_URL_PLACEHOLDER = "jdbc:"
STAGING_ATTEMPTS = 3

_SLICES = 1024


class Database:
    """A relational database accessed through Spark's JDBC data source.

    ``options`` are passed to the data source: ``driver``, ``user``, ``password``, ``batchsize``
    (rows per insert) and ``numPartitions`` (maximum concurrent connections). They default to the
    session config, unless its ``url`` points to a different database.
    """

    def __init__(
        self, spark: SparkSession, url: str = CONFIGURED_URL_PLACEHOLDER, **options: str
    ):
        settings = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        configured_url = settings.pop("url", url)
        self.spark = spark
        self.url = configured_url if url == CONFIGURED_URL_PLACEHOLDER else url
        if self.url == CONFIGURED_URL_PLACEHOLDER:
            raise ValueError(
                f"give the database's whole URL, or set {SETTING_PREFIX}url"
            )
        defaults = {"batchsize": "5000", "fetchsize": "5000", "numPartitions": "16"}
        self.options = (
            defaults | (settings if self.url == configured_url else {}) | options
        )
        self._writing = threading.Lock()

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an in-memory Derby database, which Spark tasks can only reach in local mode."""
        if not is_local(spark):
            raise ValueError(
                "on a cluster, name a database that all executors can reach"
            )
        return cls(spark, f"jdbc:derby:memory:shoptrail_{uuid.uuid4().hex};create=true")

    @classmethod
    def open(cls, spark: SparkSession, url: str | None) -> "Database":
        """Open the database at ``url``, falling back to the configured or an embedded one."""
        url = url or spark.conf.get(f"{SETTING_PREFIX}url", None)
        return cls(spark, url) if url else cls.embedded(spark)

    def read(self, table: str, **options: str) -> DataFrame:
        """Read a table. Predicate pushdown is enabled by default."""
        return self.spark.read.jdbc(self.url, table, properties=self.options | options)

    def all_rows(self, table: str, schema: str) -> DataFrame:
        """Read a small table in full, creating it if it doesn't exist."""
        self._create(table, self.spark.createDataFrame([], schema))
        return self.read(table, pushDownPredicate="false")

    def totals(
        self, table: str, column: str | None = None, origin: str | None = None
    ) -> DataFrame:
        """Return ``row_count`` and the ``total`` of a column per task, optionally for one origin.

        The aggregation is pushed down to the database to avoid transferring the rows.
        """
        task_col = self._quote("task_id")
        sum_expr = f"SUM({self._quote(column)})" if column else "0"
        from_clause = (
            f"{_origin_table_name(table)} WHERE {self._of_origins([origin])}"
            if origin
            else table
        )
        subquery = f"(SELECT {task_col}, COUNT(*) AS n, {sum_expr} AS total FROM {from_clause} GROUP BY {task_col}) sums"
        return self.read(subquery).selectExpr(
            "task_id", "bigint(n) row_count", "bigint(total) total"
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows in batches, creating the table if it doesn't exist."""
        df.write.jdbc(self.url, table, mode="append", properties=self.options)

    def add_missing(self, table: str, df: DataFrame, key: str) -> None:
        """Atomically insert rows whose ``key`` isn't in the table, creating the table if needed."""
        key = self._quote(key)
        predicate = (
            f"NOT EXISTS (SELECT 1 FROM {table} known WHERE known.{key} = given.{key})"
        )
        with self._writing:
            self._create(table, df)
            self._swap_in(
                table, df, lambda staging: [self._copy(staging, table, df, predicate)]
            )

    def replace(
        self,
        table: str,
        df: DataFrame,
        task_ids: Sequence[int],
        origins: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the given tasks' rows with ``df`` and return the stored rows.

        Executors write to a staging table, whose rows are swapped in by a single transaction.
        Readers never see a partial result, and a failed write leaves the previous one intact.
        """
        id_list = ", ".join(f"{task_id:d}" for task_id in task_ids)
        task_filter = (
            f"{self._quote('task_id')} IN ({id_list})" if task_ids else "1 = 0"
        )
        if origins:
            return self._replace_origins(table, df, task_filter, origins)

        def build_statements(staging: str) -> list[str]:
            return [
                f"DELETE FROM {table} WHERE {task_filter}",
                self._copy(staging, table, df),
            ]

        with self._writing:
            self._create(table, df)
            self._swap_in(table, df, build_statements)
        return self._rows_where(table, task_filter).select(df.columns)

    def _replace_origins(
        self, table: str, df: DataFrame, task_filter: str, origins: Sequence[str]
    ) -> DataFrame:
        """Replace the tasks' rows for the given origins only.

        Different steps can produce identical rows, so a side table tracks each row's origin and
        the main table is repopulated from it. The side table also distributes its rows evenly
        across slices for partitioned JDBC reads.
        """
        origin_table = _origin_table_name(table)
        data_df = df.drop("origin")
        sliced_df = df.withColumn(
            "slice", monotonically_increasing_id() * 389 % _SLICES
        )
        replace_filter = f"{task_filter} AND {self._of_origins(origins)}"

        def build_statements(staging: str) -> list[str]:
            return [
                f"DELETE FROM {origin_table} WHERE {replace_filter}",
                self._copy(staging, origin_table, sliced_df),
                f"DELETE FROM {table} WHERE {task_filter}",
                self._copy(origin_table, table, data_df, task_filter),
            ]

        with self._writing:
            self._create(table, data_df)
            self._create(origin_table, sliced_df)
            self._swap_in(table, sliced_df, build_statements)
        bounds = {
            "partitionColumn": "slice",
            "lowerBound": "0",
            "upperBound": str(_SLICES),
        }
        return self._rows_where(origin_table, replace_filter, **bounds).select(
            df.columns
        )

    def _rows_where(self, table: str, predicate: str, **options: str) -> DataFrame:
        subquery = f"(SELECT * FROM {table} WHERE {predicate}) chosen"
        return self.read(subquery, pushDownPredicate="false", **options)

    def _of_origins(self, origins: Sequence[str]) -> str:
        # Some databases store strings as CLOBs, which support LIKE but not equality.
        predicates = (f"{self._quote('origin')} LIKE '{origin}'" for origin in origins)
        return f"({' OR '.join(predicates)})"

    def _copy(
        self, source: str, target: str, df: DataFrame, predicate: str = "1 = 1"
    ) -> str:
        cols = ", ".join(map(self._quote, df.columns))
        return f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {source} given WHERE {predicate}"

    def _create(self, table: str, template_df: DataFrame) -> None:
        template_df.limit(0).write.jdbc(
            self.url, table, mode="ignore", properties=self.options
        )

    def _swap_in(
        self, table: str, df: DataFrame, build_statements: Callable[[str], list[str]]
    ) -> None:
        """Stage ``df``, then run the SQL returned by ``build_statements`` for the staging table."""
        df = df.select("*").persist()
        try:
            # Count first to compute the rows on all executors, not just the few JDBC writers.
            expected_count = df.count()
            for _ in range(STAGING_ATTEMPTS):
                staging = f"{table}_{uuid.uuid4().hex[:12]}"
                if self._try_swap(
                    staging, df, expected_count, build_statements(staging)
                ):
                    return
            raise RuntimeError(
                f"couldn't stage exactly {expected_count} rows for {table}"
            )
        finally:
            df.unpersist()

    def _try_swap(
        self, staging: str, df: DataFrame, expected_count: int, statements: list[str]
    ) -> bool:
        self._create(staging, df)
        try:
            self.append(staging, df)
            # If an executor is lost right after committing, the task retry inserts duplicates.
            if (
                self.read(f"(SELECT COUNT(*) AS n FROM {staging}) counted").first()[0]
                != expected_count
            ):
                return False
            self._transact(*statements)
            return True
        finally:
            self._transact(f"DROP TABLE {staging}")

    def _quote(self, column: str) -> str:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)

    def _transact(self, *statements: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _origin_table_name(table: str) -> str:
    return f"{table}_origin"
