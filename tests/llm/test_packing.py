"""Tests for sequence packing against a per-chunk reference, and for document round trips."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import batched
from math import ceil, log2

import numpy as np
import pytest

from shoptrail.llm import jobs, packing, recipes
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, read_table_rows


def reference_sequence_lengths(lengths: list[int], capacity: int) -> list[int]:
    large_chunks = sorted(length for length in lengths if 3 * length > capacity)
    seq_lengths = []
    while large_chunks:
        seq_lengths.append(large_chunks.pop())
        if candidate_chunks := [
            length for length in large_chunks if seq_lengths[-1] + length <= capacity
        ]:
            seq_lengths[-1] += candidate_chunks[-1]
            large_chunks.remove(candidate_chunks[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_seqs := [
            used for used in seq_lengths if used + length <= capacity
        ]:
            seq_lengths[seq_lengths.index(max(candidate_seqs))] += length
        else:
            seq_lengths.append(length)
    return sorted(seq_lengths)


def validated_sequence_lengths(placements: list[tuple]) -> list[int]:
    """Check (sequence_id, offset, length) rows are contiguous; return sorted sequence lengths."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    assert list(sequences) == list(range(len(sequences)))
    return sorted(map(sum, sequences.values()))


def collect_placements(df) -> list[tuple]:
    return rows_of(df.select("sequence_id", "offset", "length"))


@pytest.mark.parametrize("capacity", [1, 2, 12, 100])
def test_histogram_plan_matches_per_chunk_packing(capacity):
    rng = random.Random(capacity)
    for _ in range(100):
        length_choices = rng.choices(range(1, capacity + 1), k=rng.randint(1, 20))
        lengths = rng.choices(length_choices, k=rng.randint(0, 120))
        placements = [
            (
                run.first_sequence + step,
                run.first_offset + slot * run.length,
                run.length,
            )
            for run in packing.plan_packing(Counter(lengths), capacity)
            for rank in range(run.end_rank - run.first_rank)
            for step, slot in [divmod(rank, run.per_sequence)]
        ]
        assert Counter(length for *_, length in placements) == Counter(lengths)
        assert validated_sequence_lengths(placements) == reference_sequence_lengths(
            lengths, capacity
        )


def test_plan_stays_small_for_trillions_of_chunks():
    rng = random.Random(0)
    counts = {length: rng.randrange(10**12) // length for length in range(1, 4097)}
    assert len(packing.plan_packing(counts, 4096)) < 4096 * log2(4096)
    with pytest.raises(ValueError, match="from 1 to 4096"):
        packing.plan_packing({4097: 1}, 4096)


def test_job_packs_all_chunks_with_near_optimal_sequence_count(spark, medium, encode):
    rows = jobs.pack_sequences(spark, medium).collect()
    expected = [
        (
            doc_id,
            chunk_index,
            chunk_index * 4096,
            len(ids),
            zlib.crc32(np.array(ids, "<u4")),
        )
        for doc_id, text in read_table_rows(medium, "documents", "doc_id", "text")
        for chunk_index, ids in enumerate(batched([*encode(text), 1], 4096))
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    seq_lengths = validated_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in rows]
    )
    assert seq_lengths == reference_sequence_lengths([row.length for row in rows], 4096)
    assert len(seq_lengths) <= ceil(sum(seq_lengths) / 4096) + 1


def test_edge_cases_round_trip_through_sequences(
    odd_documents, no_documents, vocabulary, encode
):
    assigned_df = packing.assign_sequences(
        packing.chunk_documents(odd_documents, vocabulary, 1, 64), 64
    )
    actual = [
        (doc_id, tuple(ids.tolist()))
        for _, doc_ids, offsets, token_bytes in packing.assemble_sequences(
            assigned_df
        ).collect()
        for doc_id, ids in zip(
            doc_ids, np.split(np.frombuffer(token_bytes, "<u4"), offsets[1:])
        )
    ]
    expected = [
        (n, ids)
        for n, text in EDGE_CASE_DOCUMENTS
        for ids in batched([*encode(text), 1], 64)
    ]
    assert_same_rows(actual, expected)
    assert recipes.build_sequence_layout(no_documents).isEmpty()


def test_placements_are_independent_of_partitioning_with_skewed_lengths(unmerged):
    chunks_df = unmerged.range(3000).selectExpr(
        "id AS rank",
        "'x' AS row",
        "0 AS offset",
        "if(id % 3 = 0, id % 40 + 1, 7) AS length",
    )
    assigned_df = packing.assign_sequences(chunks_df, 40)
    assert rows_of(assigned_df) == rows_of(
        packing.assign_sequences(chunks_df.repartition(7), 40)
    )
    lengths = [row.length for row in chunks_df.collect()]
    assert validated_sequence_lengths(
        collect_placements(assigned_df)
    ) == reference_sequence_lengths(lengths, 40)


def test_frequent_chunk_length_fills_gaps_in_many_sequences(unmerged):
    chunks_df = unmerged.range(5000).selectExpr(
        "id", "if(id < 100, 101 + id, 1) AS length"
    )
    lengths = [row.length for row in chunks_df.collect()]
    assert (
        sum(run.length == 1 for run in packing.plan_packing(Counter(lengths), 200)) > 90
    )
    assert validated_sequence_lengths(
        collect_placements(packing.assign_sequences(chunks_df, 200))
    ) == reference_sequence_lengths(lengths, 200)
