"""Bin-pack documents into as few training sequences as possible, splitting only oversized ones.

At most two chunks longer than a third of the capacity fit in a sequence, so those are paired
greedily: the longest with the longest that still fits. Shorter chunks are then placed using
best-fit decreasing.

Chunks of equal length are interchangeable, so the plan is computed from a length histogram, which
has at most ``capacity`` rows for any corpus. It matches the plan a single machine would compute
from all chunks. Spark ranks the chunks within each length, and the rank determines their position.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from shoptrail.llm.encoding import to_binary_array, load_encoder
from shoptrail.llm.workers import Columns, expand_ranges, map_slices
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import create_local_dataframe

CAPACITY = 4096

# Salt buckets per length, to avoid skew when ranking: a third of all chunks may share one length.
_LANES = 1024


class Run(NamedTuple):
    """The placement of chunks of one length with ranks in ``[first_rank, end_rank)``.

    Consecutive sequences each receive ``per_sequence`` chunks, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceGroup(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    size: int


def chunk_documents(
    documents: DataFrame, vocab_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into chunks of up to ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (offset in the document),
    ``length``, and ``ids`` as little-endian unsigned 32-bit integers. Null or empty text produces
    a single-token chunk. Duplicate rows produce duplicate chunks.
    """

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, bounds = load_encoder(vocab_path).encode(batch["text"], end_id)
        chunk_counts = -(-np.diff(bounds) // capacity)
        doc_indices, chunk_indices = expand_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        chunk_bounds = np.append(
            bounds[doc_indices] + chunk_indices * capacity, len(ids)
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": chunk_indices,
            "start": chunk_indices * capacity,
            "length": np.diff(chunk_bounds),
            "ids": to_binary_array(ids, chunk_bounds),
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_slices(documents.select("doc_id", "text"), chunk_batch, schema)


def assign_sequences(chunks_df: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within it, without gaps.

    Only ``length`` is required. Other columns pass through, but existing ``sequence_id`` and
    ``offset`` columns are replaced. Chunks of equal length are ordered by row hash, so the result
    is independent of partitioning.
    """
    row_struct = struct("*").alias("row")
    nested_df = chunks_df.drop("sequence_id", "offset").select(
        col("length").cast("bigint"), row_struct
    )
    row_hash = xxhash64("row")
    salted_df = materialize(
        nested_df.withColumns({"lot": row_hash, "lane": pmod(row_hash, lit(_LANES))})
    )
    bucket_counts_df = materialize(salted_df.groupBy("length", "lane").count())
    length_counts = dict(
        bucket_counts_df.groupBy("length").agg(F.sum("count")).take(capacity + 1)
    )
    schema = ", ".join(f"{name} bigint" for name in Run._fields)
    runs_df = create_local_dataframe(
        chunks_df.sparkSession, plan_packing(length_counts, capacity), schema
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("lot")) - 1
    )
    # One length may have thousands of runs, so check a chunk only against those in its salt bucket.
    bucket_runs_df = (
        bucket_counts_df.withColumn("before", bucket_offset)
        .join(broadcast(runs_df), "length")
        .filter("first_rank < before + count AND end_rank > before")
        .groupBy("length", "lane", "before")
        .agg(collect_list(struct(*Run._fields[1:])).alias("runs"))
    )
    matching_run_expr = (
        "filter(runs, run -> rank >= run.first_rank AND rank < run.end_rank)"
    )
    return (
        salted_df.join(bucket_runs_df, ["length", "lane"])
        .withColumn("rank", col("before") + rank_in_bucket)
        .select("row", "length", "rank", inline(expr(matching_run_expr)))
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = expr(
        "array_sort(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        assigned_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, X'', (joined, more) -> joined || more) AS ids",
        )
    )


def plan_packing(length_counts: Mapping[int, int], capacity: int) -> list[Run]:
    """Compute a packing plan from the number of chunks of each length.

    Each length adds at most two sequence groups, and all but two of its runs at least halve a
    group's remaining capacity. The plan therefore has ``O(capacity * log2(capacity))`` runs,
    regardless of the counts.
    """
    if any(length is None or not 0 < length <= capacity for length in length_counts):
        raise ValueError(f"the length of every piece must be from 1 to {capacity}")
    layout = _PackingLayout(capacity)
    layout.match(
        {
            length: count
            for length, count in length_counts.items()
            if 3 * length > capacity
        }
    )
    for length in sorted(
        (length for length in length_counts if 3 * length <= capacity), reverse=True
    ):
        layout.best_fit(length, length_counts[length])
    return layout.runs


class _PackingLayout:
    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self.runs: list[Run] = []
        self.shelves: list[_SequenceGroup] = []
        self.placed = Counter()

    def match(self, remaining: dict[int, int]) -> None:
        """Repeatedly pair the longest chunk with the longest that still fits, in a new sequence."""
        lengths = sorted(remaining)
        while lengths:
            longest = lengths[-1]
            num_candidates = len(lengths) - (remaining[longest] == 1)
            num_fitting = bisect_right(
                lengths, self.capacity - longest, hi=num_candidates
            )
            pattern = Counter(
                [longest, lengths[num_fitting - 1]] if num_fitting else [longest]
            )
            group = self._open(
                min(
                    remaining[length] // per_sequence
                    for length, per_sequence in pattern.items()
                )
            )
            for length, per_sequence in pattern.items():
                group = self._put(group, length, per_sequence)
                remaining[length] -= per_sequence * group.size
                if not remaining[length]:
                    lengths.remove(length)
            insort(self.shelves, group)

    def best_fit(self, length: int, count: int) -> None:
        """Place chunks in the sequences with the least remaining capacity that fits them.

        A sequence stays the best fit while another chunk fits, so chunks can be placed in bulk.
        """
        while count:
            best_idx = bisect_left(self.shelves, (length,))
            if best_idx < len(self.shelves):
                group = self.shelves.pop(best_idx)
            else:
                group = self._open(-(-count // (self.capacity // length)))
            per_sequence = min(group.gap // length, count)
            num_used = min(group.size, count // per_sequence)
            insort(
                self.shelves,
                self._put(group._replace(size=num_used), length, per_sequence),
            )
            if num_used < group.size:
                insort(
                    self.shelves,
                    _SequenceGroup(
                        group.gap, group.first + num_used, group.size - num_used
                    ),
                )
            count -= per_sequence * num_used

    def _open(self, num_sequences: int) -> _SequenceGroup:
        self.sequences += num_sequences
        return _SequenceGroup(
            self.capacity, self.sequences - num_sequences, num_sequences
        )

    def _put(
        self, group: _SequenceGroup, length: int, per_sequence: int
    ) -> _SequenceGroup:
        first_rank = self.placed[length]
        self.placed[length] += per_sequence * group.size
        offset = self.capacity - group.gap
        self.runs.append(
            Run(
                length,
                first_rank,
                self.placed[length],
                group.first,
                per_sequence,
                offset,
            )
        )
        return group._replace(gap=group.gap - per_sequence * length)
