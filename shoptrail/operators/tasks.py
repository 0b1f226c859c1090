"""Parse analysis tasks from JSON and batch them to share a single scan of the action log."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from shoptrail.functions.clock import parse_date
from shoptrail.functions.literals import literal
from shoptrail.functions.text import parse_id_list, parse_strict_json, parse_text_list
from shoptrail.sources.tables import create_local_dataframe

# Supported keys in a task's JSON parameters.
PARAMETERS = (
    "startDate",
    "endDate",
    "startAge",
    "endAge",
    "professionals",
    "cities",
    "sex",
    "keywords",
    "categoryIds",
    "targetPageFlow",
)

# Each task in a batch uses one bit of a bigint mask. This also caps the per-task data broadcast.
BATCH_SIZE = 32

_VALIDATION_ERROR_SQL = """
    CASE
        WHEN params IS NULL THEN 'bad_json'
        WHEN NOT coalesce(task_type IN ('session', 'page'), false) THEN 'bad_type'
        WHEN start_date IS NULL THEN 'bad_start_date'
        WHEN endDate IS NOT NULL AND end_date IS NULL THEN 'bad_end_date'
        WHEN startAge IS NOT NULL AND start_age IS NULL THEN 'bad_age'
        WHEN endAge IS NOT NULL AND end_age IS NULL THEN 'bad_age'
        WHEN task_type = 'page' AND coalesce(size(target_page_flow), 0) < 2 THEN 'short_flow'
    END
"""


class TaskError(ValueError):
    """Raised when a task is missing, invalid, or of the wrong type for the job."""


@dataclass(frozen=True)
class Task:
    """A parsed analysis task. Filters set to None are disabled."""

    task_id: int
    task_type: str | None
    start_date: str | None
    end_date: str | None = None
    start_age: int | None = None
    end_age: int | None = None
    professionals: Sequence[str] | None = None
    cities: Sequence[str] | None = None
    sex: str | None = None
    keywords: Sequence[str] | None = None
    category_ids: Sequence[int] | None = None
    target_page_flow: Sequence[int] | None = None
    problem: str | None = None
    task_status: str | None = None

    @property
    def in_range(self) -> str:
        """SQL predicate for this task's date range, comparing ``date`` as a string."""
        upper_bound = f" AND date <= {literal(self.end_date)}" if self.end_date else ""
        return f"date >= {literal(self.start_date)}{upper_bound}"


def decode_tasks(tasks_df: DataFrame) -> DataFrame:
    """Parse task parameters into typed columns, with the first validation error in ``problem``.

    ``task_param`` is a JSON object of arrays. Only the first element of each array is used.
    """

    def parse_age(column: str) -> Column:
        return expr(
            rf"if({column} RLIKE r'\A[0-9]{{1,9}}\z', try_cast({column} AS int), NULL)"
        )

    parsed = {
        "start_date": parse_date("startDate"),
        "end_date": parse_date("endDate"),
        "start_age": parse_age("startAge"),
        "end_age": parse_age("endAge"),
        "professionals": parse_text_list("professionals"),
        "cities": parse_text_list("cities"),
        "sex": col("sex"),
        "keywords": parse_text_list("keywords"),
        "category_ids": parse_id_list("categoryIds"),
        "target_page_flow": parse_id_list("targetPageFlow"),
    }
    valid_params_sql = (
        "if(exists(map_values(params), value -> value IS NULL), NULL, params)"
    )
    return (
        tasks_df.withColumn(
            "params", parse_strict_json("task_param", "map<string, array<string>>")
        )
        .withColumn("params", expr(valid_params_sql))
        .withColumns(
            {key: expr(f"nullif(get(params['{key}'], 0), '')") for key in PARAMETERS}
        )
        .withColumns(parsed)
        .selectExpr(
            "task_id",
            "task_type",
            "task_status",
            *parsed,
            f"{_VALIDATION_ERROR_SQL} AS problem",
        )
    )


def collect_tasks(tasks_df: DataFrame) -> list[Task]:
    """Collect tasks to the driver, sorted by id. The control table doesn't grow with the log."""
    date_cols = {name: col(name).cast("string") for name in ("start_date", "end_date")}
    rows = decode_tasks(tasks_df).withColumns(date_cols).collect()
    return sorted((Task(**row.asDict()) for row in rows), key=lambda task: task.task_id)


def filter_runnable(tasks: Iterable[Task], task_type: str | None = None) -> list[Task]:
    """Return the tasks that passed validation, optionally filtered by type."""
    return [t for t in tasks if t.problem is None and task_type in (None, t.task_type)]


def find_task(tasks_df: DataFrame, task_id: int, task_type: str) -> Task:
    """Return the runnable task with the given id and type, or raise :class:`TaskError`."""
    matches = collect_tasks(tasks_df.filter(col("task_id") == task_id))
    if not matches:
        raise TaskError(f"there is no task {task_id}")
    task = matches[0]
    if task.problem:
        raise TaskError(f"task {task_id} can't run: {task.problem}")
    if task.task_type != task_type:
        raise TaskError(
            f"task {task_id} is a {task.task_type} task, not a {task_type} task"
        )
    return task


class TaskBatch:
    """A batch of up to ``BATCH_SIZE`` runnable tasks that share scans and shuffles of the log.

    To avoid duplicating rows per task, the ``tasks`` column holds a bigint bitmask of the tasks a
    row belongs to. :meth:`by_task` explodes it into one row per task as late as possible.
    """

    def __init__(self, spark: SparkSession, tasks: Iterable[Task]):
        self.spark = spark
        self.tasks = tuple(tasks)
        if len(self.tasks) > BATCH_SIZE:
            raise ValueError(f"a batch holds at most {BATCH_SIZE} tasks")
        self.ids = [task.task_id for task in self.tasks]
        self.ranges = self._sharing(lambda task: task.in_range)

    @classmethod
    def split(cls, spark: SparkSession, tasks: Iterable[Task]) -> list["TaskBatch"]:
        """Split tasks into batches, returning one empty batch if there are no tasks."""
        return [cls(spark, chunk) for chunk in list(batched(tasks, BATCH_SIZE)) or [()]]

    def _sharing(self, predicate: Callable[[Task], str]) -> dict[str, int]:
        """Map each distinct SQL predicate to the bitmask of the tasks that share it."""
        masks = defaultdict(int)
        for bit, task in enumerate(self.tasks):
            masks[predicate(task)] |= 1 << bit
        return dict(masks)

    def mask(self, predicate: Callable[[Task], str]) -> Column:
        """Return the bitmask of the tasks whose SQL predicate matches the row."""
        terms = (
            f"if({sql}, {mask}L, 0)" for sql, mask in self._sharing(predicate).items()
        )
        return expr(" | ".join(terms) or "0L")

    def any(self, predicate: Callable[[Task], str]) -> Column:
        """Combine the tasks' SQL predicates with OR, in a form that allows predicate pushdown."""
        return expr(" OR ".join(self._sharing(predicate)) or "false")

    def bit_of(self, task_id_col: str) -> Column:
        """Return the single-bit mask of the task whose id is in ``task_id_col``."""
        return self.mask(lambda task: f"{task_id_col} = {literal(task.task_id)}")

    def scan(self, log: DataFrame) -> DataFrame:
        """Filter to rows whose ``date`` is in any task's range and add the ``tasks`` bitmask."""
        range_mask = self.mask(
            lambda task: task.in_range if len(self.ranges) > 1 else "true"
        )
        return log.filter(self.any(lambda task: task.in_range)).withColumn(
            "tasks", range_mask
        )

    def by_range(self, df: DataFrame) -> DataFrame:
        """Explode to one row per matching date range, narrowing ``tasks`` to that range's tasks."""
        if len(self.ranges) == 1:
            return df
        masks = ", ".join(map(literal, self.ranges.values()))
        explode_sql = f"explode(CAST(array({masks}) AS array<bigint>)) AS sharing"
        return apply_task_masks(df.selectExpr("*", explode_sql), "sharing")

    def by_task(self, df: DataFrame) -> DataFrame:
        """Explode to one row per task in the ``tasks`` bitmask, adding its ``task_id``."""
        pairs = ", ".join(
            f"({literal(tid)}, {1 << bit}L)" for bit, tid in enumerate(self.ids)
        )
        inline_sql = f"inline(CAST(array({pairs}) AS array<struct<task_id: bigint, bit: bigint>>))"
        return apply_task_masks(df.selectExpr("*", inline_sql), "bit")

    def complete(self, task_counts: DataFrame) -> DataFrame:
        """Zero-fill counts for missing tasks. Expects at most one input row per task."""
        all_tasks = create_local_dataframe(self.spark, zip(self.ids), "task_id bigint")
        return all_tasks.join(broadcast(task_counts), "task_id", "left").fillna(0)


def apply_task_masks(df: DataFrame, *mask_cols: str) -> DataFrame:
    """Bitwise-AND ``tasks`` with ``mask_cols``, then drop those columns and rows with no tasks."""
    combined_mask = expr(" & ".join(["tasks", *mask_cols]))
    return df.withColumn("tasks", combined_mask).filter("tasks != 0").drop(*mask_cols)
