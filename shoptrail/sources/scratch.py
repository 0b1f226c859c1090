"""Scratch space on storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources import files

# Paths written by materialize() in the innermost short_lived() block; None outside any block.
_temporary_paths: ContextVar[list[str] | None] = ContextVar("short_lived", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="shoptrail-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/shoptrail/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new scratch path."""
    return output or new_scratch_path(spark, "output")


def resolve_output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return the path of the named table or model under :func:`resolve_output_folder`."""
    return f"{resolve_output_folder(spark, output)}/{name}"


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table in scratch space and read it back.

    This truncates the lineage, so executor loss causes no recomputation, and gives the optimizer
    accurate size statistics for choosing broadcast joins. The table is deleted when the
    application exits, or at the end of an enclosing :func:`short_lived` block. It is read back in
    ``session``, which defaults to the DataFrame's own session.
    """
    spark = session or rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path, mode="errorifexists")
    if (temp_paths := _temporary_paths.get()) is not None:
        temp_paths.append(path)
    else:
        fs, hadoop_path = files.get_fs_and_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables written by :func:`materialize` within this block."""
    temp_paths = []
    token = _temporary_paths.set(temp_paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in temp_paths:
            fs, hadoop_path = files.get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


def self_contained(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to eagerly materialize its result and delete its intermediate tables.

    The operator's first argument must be a DataFrame.
    """

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with short_lived(rows.sparkSession):
            return outer_context.run(materialize, operator(rows, *args, **kwargs))

    return wrapper


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint to truncate lineage; cheaper than :func:`materialize`, but without size stats."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()
