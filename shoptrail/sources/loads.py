"""Incrementally loaded tables that apply each load exactly once.

A load appends only its own partial results, such as its session summaries, so its cost is
independent of the table size. Partial results are merged on read. Compaction persists the merged
result as a starting point for later reads.

::

    <path>/loads/<load id>/<attempt>/       committed once Spark writes the _SUCCESS marker
    <path>/compacted/<name>/                committed once the _loads manifest lists its loads
"""

import re
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shoptrail.sources import files
from shoptrail.sources.tables import create_local_dataframe

# Either a name made of letters, digits, dots and dashes, or a streaming batch ID.
LoadId = str | int


@dataclass
class LoadTable:
    """A merge-on-read table at ``path``; ``combine`` merges partial results in any arrival order.

    If ``dated_by`` names a non-null date or timestamp column, rows are partitioned by day.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    dated_by: str | None = None

    def loads(self) -> set[str]:
        """Return the IDs of all committed loads."""
        return set(self._folders("*"))

    def holds(self, load_id: LoadId) -> bool:
        """Return whether the load has been committed."""
        if not re.fullmatch(r"[^\W_][\w.-]*", str(load_id), re.ASCII):
            raise ValueError(f"{load_id!r} can't be the id of a load")
        return bool(self._folders(str(load_id)))

    def add(self, rows: DataFrame, load_id: LoadId) -> None:
        """Write a load's partial results, unless the load is already committed."""
        if not self.holds(load_id):
            self._write(rows, f"{self.path}/loads/{load_id}/{uuid.uuid4().hex[:12]}")

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read and merge all loads, optionally pruning to the given day partitions."""
        folders, compacted_ids = self._compacted()
        folders += [
            folder
            for load_id, folder in self._folders("*").items()
            if load_id not in compacted_ids
        ]
        if days is not None:
            partitions = files.glob(
                self.spark,
                f"{self.path}/{{loads/*,compacted}}/*/day={_glob_alternatives(days)}",
            )
            active_folders = set(folders)
            folders = [
                folder
                for folder in partitions
                if folder.rpartition("/")[0] in active_folders
            ]
        return (
            self.combine(self._scan(folders)) if self.combine else self._scan(folders)
        )

    def rows_of(self, load_ids: Collection[LoadId]) -> DataFrame:
        """Read the unmerged rows written by the given loads."""
        return self._scan(
            self._folders(_glob_alternatives(load_ids)).values() if load_ids else ()
        )

    def folders_of(self, load_id: LoadId) -> DataFrame:
        """Return the ``day`` partition values written by a load, without opening any files."""
        partitions = files.glob(
            self.spark, f"{self._folders(str(load_id))[str(load_id)]}/day=*"
        )
        return create_local_dataframe(
            self.spark, ([path.rpartition("=")[2]] for path in partitions), "day string"
        )

    def compact(self) -> None:
        """Persist the merged rows. Nothing is deleted, so concurrent reads and writes are safe."""
        folders, compacted_ids = self._compacted()
        loads = self._folders("*")
        if new_folders := [
            folder for load_id, folder in loads.items() if load_id not in compacted_ids
        ]:
            target = f"{self.path}/compacted/{len(loads):09d}-{uuid.uuid4().hex[:12]}"
            df = self._scan(folders + new_folders)
            self._write(self.combine(df) if self.combine else df, target)
            files.create_atomically(self.spark, f"{target}/_loads", "\n".join(loads))

    def _folders(self, pattern: str) -> dict[str, str]:
        """Map each matching load ID to one successful attempt; its attempts hold the same rows."""
        markers = files.glob(self.spark, f"{self.path}/loads/{pattern}/*/_SUCCESS")
        return {marker.split("/")[-3]: marker.rpartition("/")[0] for marker in markers}

    def _compacted(self) -> tuple[list[str], set[str]]:
        """Return the latest compacted folder, if any, and the load IDs it covers."""
        for manifest in files.glob(self.spark, f"{self.path}/compacted/*/_loads")[-1:]:
            return [manifest.rpartition("/")[0]], set(
                files.read(self.spark, manifest).split()
            )
        return [], set()

    def _scan(self, folders: Collection[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows = rows.to(StructType.fromDDL(self.schema))
        day_col = self.dated_by and "day"
        if day_col:
            # Rebalance to get evenly sized files despite skew between days.
            rows = rows.withColumn(day_col, col(self.dated_by).cast("date")).hint(
                "rebalance", day_col
            )
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(folder, partitionBy=day_col)


def days_of(rows: DataFrame, day: Column | str) -> list[str]:
    """Collect the distinct values of a date column as strings for :meth:`LoadTable.read`."""
    days_df = rows.select(day).toDF("day").distinct().selectExpr("string(day)")
    return [day_str for (day_str,) in days_df.collect()]


def _glob_alternatives(names: Collection) -> str:
    return f"{{{','.join(map(str, names))}}}"
