"""Tests for SimHash fingerprints, the trie join and connected components against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shoptrail.llm import jobs, simhash
from shoptrail.sources.tables import create_local_dataframe
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_table_rows,
)


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42) for i in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_clusters(fingerprints: list[tuple], max_distance: int = 2) -> list[tuple]:
    components = {value: {value} for _, value in fingerprints}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= max_distance and components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    min_doc_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_doc_ids.setdefault(id(components[value]), doc_id)
    return [
        (doc_id, value, min_doc_ids.get(id(components[value])))
        for doc_id, value in fingerprints
    ]


def collect_clusters(df) -> list[tuple]:
    return [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in df.collect()
    ]


def generate_similar_fingerprints(rng: random.Random, size: int) -> list[int]:
    """Generate fingerprints by flipping a few bits of earlier ones, often at the same positions."""
    values = [rng.getrandbits(64), 0]
    hot_bits = [0, 63, *rng.sample(range(64), 14)]
    while len(values) < size:
        bits = rng.sample(
            rng.choice([hot_bits, hot_bits, range(64)]), rng.randint(1, 4)
        )
        values.append(rng.choice(values) ^ sum(1 << bit for bit in set(bits)))
    return values


@pytest.mark.parametrize("max_distance", [0, 1, 2, 5])
def test_trie_join_finds_each_close_pair_once(monkeypatch, max_distance):
    monkeypatch.setattr(simhash, "_FRONTIER", 500)
    cells = [
        sorted(set(generate_similar_fingerprints(random.Random(size), size)))
        for size in (300, 2, 90)
    ]
    fingerprints = sum(cells, [])
    offsets = np.cumsum([0, *map(len, cells)])
    pair_batches = simhash.find_close_pairs(
        np.array(fingerprints, np.uint64), offsets, max_distance
    )
    assert sorted(pair for batch in pair_batches for pair in zip(*batch)) == [
        (a, b)
        for start, end in zip(offsets, offsets[1:])
        for a, b in combinations(range(start, end), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def test_job_matches_brute_force(spark, medium):
    texts = read_table_rows(medium, "documents", "doc_id", "text")
    clusters = reference_clusters(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in texts]
    )
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in clusters
    ]
    assert_same_rows(rows_of(jobs.group_near_copies(spark, medium)), expected)


def test_edge_cases_match_brute_force(odd_documents, no_documents):
    fingerprints = [
        (doc_id, reference_fingerprint(text, 2)) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(
        collect_clusters(simhash.cluster(odd_documents, 2)),
        reference_clusters(fingerprints),
    )
    assert simhash.drop_near_duplicates(no_documents).isEmpty()


def test_splitting_oversized_cells_preserves_clusters(unmerged, monkeypatch):
    fingerprints = list(enumerate(generate_similar_fingerprints(random.Random(5), 700)))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints
    ]
    input_df = create_local_dataframe(
        unmerged, signed_rows, "doc_id bigint, fingerprint bigint"
    )
    original_cells = simhash._cells
    max_cell_sizes = []

    def cells_spy(*args):
        cells_df = original_cells(*args)
        max_cell_sizes.extend(
            cells_df.groupBy("cell").count().agg({"count": "max"}).first()
        )
        return cells_df

    monkeypatch.setattr(simhash, "fingerprints", lambda df, _: df)
    monkeypatch.setattr(simhash, "_cells", cells_spy)
    assert_same_rows(
        collect_clusters(simhash.cluster(input_df, cell_rows=12)),
        reference_clusters(fingerprints),
    )
    assert max_cell_sizes[0] <= 12


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = generate_text(7, 20_000)
    rows = [(5, text), (3, f"{text} more"), (3, f"{text} more"), (4, text.upper())]
    rows += [
        (9, generate_text(8, 50)),
        (None, generate_text(9, 50)),
        (20, None),
        (21, " "),
    ]
    documents_df = make_documents_df(spark, rows)
    expected_df = documents_df.filter(
        "doc_id IS NULL OR doc_id IN (3, 9, 20)"
    ).distinct()
    assert rows_of(simhash.drop_near_duplicates(documents_df)) == rows_of(expected_df)
