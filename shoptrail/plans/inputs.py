"""Helpers for reading job inputs and running jobs over task batches."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.actions import parse_actions
from shoptrail.operators.tasks import (
    Task,
    TaskBatch,
    collect_tasks,
    find_task,
    filter_runnable,
)
from shoptrail.sources.database import Database
from shoptrail.sources.tables import has_table, read_log, read_table

TASK_TABLE = "analysis_task"
# Spark config key that overrides the task table name in a database.
TASK_TABLE_SETTING = "spark.shoptrail.taskTable"


def read_actions(spark: SparkSession, source: str) -> DataFrame:
    """Read and parse the action log. Column pruning skips the columns that a job doesn't use."""
    return parse_actions(read_log(spark, source))


def read_task_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the task control table from a source or a JDBC URL."""
    if location.startswith("jdbc:"):
        return Database(spark, location).read(
            spark.conf.get(TASK_TABLE_SETTING, TASK_TABLE)
        )
    return read_table(spark, location, TASK_TABLE)


def copy_tasks(spark: SparkSession, source: str, database: Database) -> None:
    """Insert missing tasks into the database from the source's task table, if it has one."""
    if has_table(spark, source, TASK_TABLE):
        table = spark.conf.get(TASK_TABLE_SETTING, TASK_TABLE)
        database.add_missing(table, read_task_table(spark, source), "task_id")


def read_tasks(
    spark: SparkSession, location: str, task_type: str | None = None
) -> list[Task]:
    """Return the runnable tasks ordered by id, optionally filtered by type."""
    return filter_runnable(collect_tasks(read_task_table(spark, location)), task_type)


def read_single_task_batch(
    spark: SparkSession, location: str, task_type: str, task_id: int | None
) -> TaskBatch:
    """Return a batch for ``task_id``, defaulting to the first runnable task of this type, if any."""
    if task_id is None:
        return TaskBatch(spark, read_tasks(spark, location, task_type)[:1])
    return TaskBatch(
        spark, [find_task(read_task_table(spark, location), task_id, task_type)]
    )


def run_in_batches(
    spark: SparkSession, tasks: Iterable[Task], job: Callable[[TaskBatch], DataFrame]
) -> DataFrame:
    """Run the job once per batch of tasks and union the results."""
    return reduce(DataFrame.unionByName, map(job, TaskBatch.split(spark, tasks)))


def run_for_tasks(
    spark: SparkSession,
    source: str,
    task_type: str | None,
    job: Callable[[TaskBatch], DataFrame],
) -> DataFrame:
    """Run the job for all runnable tasks of the given type and union the results."""
    return run_in_batches(spark, read_tasks(spark, source, task_type), job)
