"""Run a streaming job on a live stream, or replay a static table through it."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrail.sources import files, schemas
from shoptrail.sources.loads import LoadTable
from shoptrail.sources.outputs import has_same_rows, write_table
from shoptrail.sources.scratch import resolve_output_folder, short_lived
from shoptrail.sources.tables import read_table

REPLAY_BATCHES = 3
# Multiple files per batch let tasks read it in parallel.
_FILES_PER_BATCH = 4
# Tasks can't share a Parquet row group, so a larger table gets more files rather than larger ones.
_MOST_FILE_ROWS = 250_000


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files arriving in a folder as a stream, using the table's declared schema."""
    reader = spark.readStream.schema(schemas.BY_TABLE[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class StreamJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint in one folder.

    After a restart, Spark retries the unfinished micro-batch with the same batch ID. Every table
    skips IDs it has already committed, so each row is counted exactly once.
    """

    table = "user_visit_action"
    output_mode = "append"
    # The stored table that holds the job's result.
    published: LoadTable

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder)

    def stored(
        self,
        name: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        dated_by: str | None = None,
    ) -> LoadTable:
        """Return a table in the job's folder that stores each micro-batch as one load."""
        return LoadTable(self.spark, f"{self.folder}/{name}", schema, combine, dated_by)

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to :meth:`absorb`.

        Spark does not prune unused columns from the result, so return only those needed.
        """

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables. Must be idempotent."""

    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""
        return self.published.read()

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. The default trigger, ``availableNow``, stops once caught up."""
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", f"{self.folder}/progress/{type(self).__name__}"
            )
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(short_lived(self.spark)(self.absorb))
            .start()
        )

    def replay(self, source: str, batches: int = REPLAY_BATCHES) -> DataFrame:
        """Replay a source table in at least ``batches`` micro-batches, if it has enough rows.

        Rows are staged as small files regardless of the table's file layout. A later replay
        resumes from the checkpoint and stages only new rows. Streamed rows can't be retracted, so
        a ``ValueError`` is raised if any were deleted or updated in the source table.
        """
        source_df = read_table(self.spark, source, self.table, check=True)
        staging_folder = f"{self.folder}/replay/{type(self).__name__}"
        latest_folder = _append_new_rows(
            source_df, staging_folder, batches * _FILES_PER_BATCH
        )
        files_per_batch = max(
            len(files.list_names(self.spark, latest_folder)) // batches, 1
        )
        stream = read_file_stream(
            self.spark, f"{staging_folder}/[0-9]*", self.table, files_per_batch
        )
        self.start(stream).awaitTermination()
        self.published.compact()
        return self.result()


def _append_new_rows(df: DataFrame, staging_folder: str, num_files: int) -> str:
    """Write any rows not yet staged to a new subfolder, and return the latest subfolder."""
    spark = df.sparkSession
    if existing_folders := files.glob(spark, f"{staging_folder}/[0-9]*"):
        staged_df = spark.read.schema(df.schema).parquet(*existing_folders)
        if has_same_rows(df, staged_df):
            return existing_folders[-1]
        if not staged_df.exceptAll(df).isEmpty():
            raise ValueError(
                f"the table has changed or lost rows that were replayed in {staging_folder}"
            )
        df = df.exceptAll(staged_df)
    folder = f"{staging_folder}/{len(existing_folders):06d}"
    write_table(
        df, folder, file_rows=min(max(df.count() // num_files, 1), _MOST_FILE_ROWS)
    )
    return folder
