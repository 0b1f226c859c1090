"""Utilities for running NumPy code inside Spark tasks on size-bounded batch slices."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.sources import files
from shoptrail.sources.scratch import new_scratch_path

Columns = Mapping[str, Any]

# Approximate bytes of text a task processes at a time. A larger text gets its own slice.
SLICE_BYTES = 2 << 20

_package_recipients = weakref.WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    if spark.sparkContext in _package_recipients:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    # A package imported from an archive was already shipped with the application.
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{new_scratch_path(spark, 'code')}.zip"
        files.create(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(file_uri(spark, path))
    _package_recipients.add(spark.sparkContext)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dictionaries of arrays or lists."""
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    text_col: str = "text",
) -> DataFrame:
    """Apply ``func`` to each slice from :func:`slice_batches`, sized by ``text_col``."""
    df = df.withColumn(text_col, df[text_col].cast("string"))
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, text_col)), schema
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` in ``text_col``."""
    for batch in batches:
        for start, end in split_by_size(
            pc.binary_length(batch[text_col]).fill_null(0), SLICE_BYTES
        ):
            yield batch.slice(start, end - start)


def split_by_size(
    sizes: np.ndarray | pa.Array, limit: int
) -> Iterator[tuple[int, int]]:
    """Yield index ranges covering ``sizes``; each sums to at most ``limit`` or has one element."""
    bounds, start = sizes_to_bounds(sizes), 0
    while start < len(bounds) - 1:
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield start, end
        start = end


def sizes_to_bounds(sizes: Iterable[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(np.asarray(sizes, np.int64))])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, end)`` ranges, returning each element's range index and its value."""
    sizes = np.maximum(ends - starts, 0)
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        starts - sizes_to_bounds(sizes)[:-1], sizes
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings; nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.binary()).to_pylist()
    ]


def file_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI Spark uses for a path, so all tasks resolve it identically."""
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def create_file(uri: str) -> pa.NativeFile:
    """Open a file for writing inside a task, creating its parent directory where supported."""
    fs, path = pyarrow.fs.FileSystem.from_uri(uri)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads inside a task."""
    fs, path = pyarrow.fs.FileSystem.from_uri(uri)
    return fs.open_input_file(path)
