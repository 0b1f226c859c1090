"""Store a corpus as a single stream of token ids in bit-packed, random-access files.

Each id uses the minimum bit width for the vocabulary. Integers are little-endian. File layout::

    blocks           up to 65,536 ids each, least significant bit first, padded to a whole byte
    block table      64-bit token offset of each block, then 64-bit byte offset of each block
    document table   64-bit token offset of each document, 64-bit doc_ids, and a null flag each
    trailer          "BITIDS01", then bits per id, block count and document count as 64-bit integers

Each offset list has one extra entry that marks the end. A folder contains the token files under
``ids/`` and a Parquet ``manifest`` that lists them. Each task attempt uses unique file names and
only the manifest is committed, so orphaned files from a lost executor are never read.
"""

import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from shoptrail.llm.encoding import ID_TYPE, to_binary_array, load_encoder
from shoptrail.llm.workers import (
    Columns,
    sizes_to_bounds,
    create_file,
    file_uri,
    map_partitions,
    open_file,
    slice_batches,
    split_by_size,
)
from shoptrail.operators.skew import look_up, get_shuffle_partitions

BLOCK_IDS = 1 << 16
FILE_IDS = 1 << 28

_MAGIC = b"BITIDS01"
_TRAILER = struct.Struct("<8sqqq")
# Approximate number of ids a reader unpacks at a time.
_READ_IDS = 1 << 20
# Stripe length in ids. Ranges are matched to files with the stripe index as the join key.
_STRIPE_IDS = 1 << 24


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into bytes using ``bits`` bits per id."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} doesn't fit into {bits} bits")
    groups = np.pad(ids.astype(ID_TYPE), (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), bits), np.uint8)
    for id_idx, byte_idx, shift in _iter_byte_overlaps(bits):
        column = groups[:, id_idx]
        packed[:, byte_idx] |= (
            column >> shift if shift >= 0 else column << -shift
        ).astype(np.uint8)
    return packed.tobytes()[: -(-len(ids) * bits // 8)]


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack ``count`` ids from bytes produced by :func:`pack_bits`."""
    packed = np.frombuffer(data + bytes(-len(data) % bits), np.uint8).reshape(-1, bits)
    groups = np.zeros((8, len(packed)), ID_TYPE)
    for id_idx, byte_idx, shift in _iter_byte_overlaps(bits):
        column = packed[:, byte_idx].astype(ID_TYPE)
        groups[id_idx] |= column << shift if shift >= 0 else column >> -shift
    return (groups.T & (1 << bits) - 1).ravel()[:count]


def _iter_byte_overlaps(bits: int) -> Iterator[tuple[int, int, int]]:
    """Yield (id index, byte index, bit shift) for each overlap of 8 ids with ``bits`` bytes."""
    for id_idx in range(8):
        for byte_idx in range(id_idx * bits // 8, -(-(id_idx + 1) * bits // 8)):
            yield id_idx, byte_idx, 8 * byte_idx - id_idx * bits


class TokenWriter:
    """Streams documents into one file, keeping only the block and document tables in memory."""

    def __init__(self, stream: pa.NativeFile, bits: int):
        self.stream, self.bits = stream, bits
        self.block_places, self.block_offsets = [0], [0]
        self.doc_ids, self.doc_sizes = [], []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> None:
        """Append documents whose token ids are the segments of ``ids`` delimited by ``bounds``."""
        self.doc_ids.extend(doc_ids.to_pylist())
        self.doc_sizes.extend(np.diff(bounds).tolist())
        for start in range(0, len(ids), BLOCK_IDS):
            block = ids[start : start + BLOCK_IDS]
            bytes_written = self.stream.write(pack_bits(block, self.bits))
            self.block_places.append(self.block_places[-1] + len(block))
            self.block_offsets.append(self.block_offsets[-1] + bytes_written)

    def finish(self) -> None:
        """Write the tables and the trailer."""
        filled_doc_ids = [doc_id or 0 for doc_id in self.doc_ids]
        for table in (
            self.block_places,
            self.block_offsets,
            sizes_to_bounds(self.doc_sizes),
            filled_doc_ids,
        ):
            self.stream.write(np.array(table, "<i8").tobytes())
        self.stream.write(bytes(doc_id is None for doc_id in self.doc_ids))
        num_blocks = len(self.block_places) - 1
        self.stream.write(
            _TRAILER.pack(_MAGIC, self.bits, num_blocks, len(self.doc_ids))
        )


class TokenReader:
    """Random-access reader for one file. Document ``n`` spans ``[bounds[n], bounds[n + 1])``."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        trailer_offset = file.size() - _TRAILER.size
        if trailer_offset < 0 or not (
            trailer := file.read_at(_TRAILER.size, trailer_offset)
        ).startswith(_MAGIC):
            raise ValueError("not a complete token file")
        _, self.bits, num_blocks, num_docs = _TRAILER.unpack(trailer)
        table_ends = np.cumsum([num_blocks + 1, num_blocks + 1, num_docs + 1, num_docs])
        tables_size = 8 * table_ends[-1] + num_docs
        tables = file.read_at(tables_size, trailer_offset - tables_size)
        arrays = np.split(np.frombuffer(tables, "<i8", table_ends[-1]), table_ends[:-1])
        self.block_places, self.block_offsets, self.bounds, doc_ids = arrays
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(tables, bool, offset=8 * table_ends[-1])
        )

    def read(self, first: int, end: int) -> np.ndarray:
        """Return the ids in the non-empty range ``[first, end)``, with one read of their blocks."""
        first_block = np.searchsorted(self.block_places, first, "right") - 1
        end_block = np.searchsorted(self.block_places, end)
        positions = self.block_places[first_block : end_block + 1]
        offsets = self.block_offsets[first_block : end_block + 1]
        data = self.file.read_at(offsets[-1] - offsets[0], offsets[0])
        blocks = zip(
            offsets[:-1] - offsets[0], offsets[1:] - offsets[0], np.diff(positions)
        )
        ids = np.concatenate(
            [unpack_bits(data[lo:hi], self.bits, count) for lo, hi, count in blocks]
        )
        return ids[first - positions[0] : end - positions[0]]


def write_tokens(
    documents: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int,
    file_ids: int = FILE_IDS,
) -> None:
    """Tokenize documents and write them to a new ``folder`` in ascending ``doc_id`` order.

    ``end_id`` is appended to each document, so null or empty text yields only that id. Null doc_ids
    sort first, ties are broken by text hash, and duplicate rows are kept. The writer rolls over to
    a new file after reaching ``file_ids`` ids or ``file_ids / 256`` documents.
    """
    base_uri = file_uri(documents.sparkSession, folder)
    bits = max(load_encoder(vocabulary).size - 1, end_id, 1).bit_length()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = load_encoder(vocabulary)
        slices = slice_batches(batches)
        partition_id = TaskContext.get().partitionId()
        for file_idx, first_slice in enumerate(slices):
            file_name = (
                f"ids/{partition_id:07d}-{file_idx:05d}-{uuid.uuid4().hex[:12]}.bin"
            )
            with create_file(f"{base_uri}/{file_name}") as stream:
                writer = TokenWriter(stream, bits)
                for batch in chain([first_slice], slices):
                    writer.add(batch["doc_id"], *encoder.encode(batch["text"], end_id))
                    if (
                        max(writer.block_places[-1], 256 * len(writer.doc_ids))
                        >= file_ids
                    ):
                        break
                writer.finish()
            file_stats = {
                "n_documents": [len(writer.doc_ids)],
                "n_tokens": writer.block_places[-1:],
            }
            yield {"file": [file_name], **file_stats}

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        documents.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(sort_keys)
    )
    manifest = map_partitions(
        sorted_df, write_files, "file string, n_documents bigint, n_tokens bigint"
    )
    # This window is the only single-partition step, and it handles just one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    manifest.withColumn("start", start).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``file`` with its ``n_documents``, ``n_tokens`` and stream offset ``start``."""
    return spark.read.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    base_uri = file_uri(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{base_uri}/{entry['file']}") as file:
                reader = TokenReader(file)
                for start, end in split_by_size(np.diff(reader.bounds), _READ_IDS):
                    bounds = reader.bounds[start : end + 1]
                    yield {
                        "doc_id": reader.doc_ids[start:end],
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": to_binary_array(
                            reader.read(bounds[0], bounds[-1]), bounds - bounds[0]
                        ),
                    }

    manifest = read_manifest(spark, folder).repartition(get_shuffle_partitions(spark))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_partitions(manifest, read_files, schema)


def read_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    """Read the ``ids`` in each ``[start, end)`` range of the stream, such as training windows.

    Only the blocks that overlap a range are read, and ranges may span documents and files. Ranges
    are deduplicated and clipped to the stream; any that are empty after clipping are dropped.
    """
    base_uri = file_uri(ranges.sparkSession, folder)
    manifest = read_manifest(ranges.sparkSession, folder)
    total_tokens = manifest.agg(F.sum("n_tokens")).first()[0] or 0

    def explode_stripes(first: str, end: str) -> str:
        return f"explode(sequence({first} DIV {_STRIPE_IDS}, ({end} - 1) DIV {_STRIPE_IDS})) stripe"

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for file_name, file_segments in batch.to_pandas().groupby("file"):
                with open_file(f"{base_uri}/{file_name}") as file:
                    reader = TokenReader(file)
                    for start, end in split_by_size(
                        file_segments.high - file_segments.low, _READ_IDS
                    ):
                        chunk = file_segments.iloc[start:end]
                        ids = [
                            reader.read(*span).tobytes()
                            for span in zip(chunk.low, chunk.high)
                        ]
                        yield {
                            "start": chunk.start,
                            "end": chunk.end,
                            "file": chunk.file,
                            "ids": ids,
                        }

    clipped_start = "greatest(start, 0)"
    clipped_end = f"least(end, {total_tokens})"
    valid_ranges = (
        ranges.select("start", "end").dropna().where(f"{clipped_start} < {clipped_end}")
    )
    file_stripes = manifest.selectExpr(
        "file",
        "start AS origin",
        "n_tokens",
        explode_stripes("start", "start + n_tokens"),
    )
    segments = (
        look_up(
            valid_ranges.selectExpr("*", explode_stripes(clipped_start, clipped_end)),
            file_stripes,
            "stripe",
            ["start", "end"],
        )
        .withColumn("low", expr("greatest(start - origin, 0)"))
        .withColumn("high", expr("least(end - origin, n_tokens)"))
        .where("low < high")
        .select("start", "end", "file", "low", "high")
        .distinct()
        .orderBy("file", "low")
    )
    concat_expr = "aggregate(array_sort(collect_list(struct(file, ids))).ids, X'', (a, b) -> a || b)"
    return (
        map_partitions(
            segments, read_segments, "start bigint, end bigint, file string, ids binary"
        )
        .groupBy("start", "end")
        .agg(expr(concat_expr).alias("ids"))
    )
