"""Near-duplicate detection using SimHash (Charikar, 2002) and a self-join of binary tries.

1. Compute a 64-bit fingerprint per text, and deduplicate fingerprints before any shuffle.
2. Bucket the distinct fingerprints into *cells*. If the bits are split into ``k + 1`` blocks, two
   fingerprints within Hamming distance ``k`` match on at least one block, so one cell per block
   and value misses no pair. Oversized cells are split again on the bits that vary within them.
3. Each task self-joins the trie of each of its cells, pruning a node pair as soon as its prefixes
   exceed the maximum distance. It emits a spanning forest rather than all pairs.
4. Spark merges the forests into connected components.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, expr, lit
from xxhash import xxh64_intdigest

from shoptrail.llm.survivors import deduplicate_by_key, row_key
from shoptrail.llm.words import split_at_spaces
from shoptrail.llm.workers import (
    Columns,
    sizes_to_bounds,
    expand_ranges,
    map_partitions,
    map_slices,
)
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.skew import look_up
from shoptrail.sources.scratch import materialize, self_contained

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
CELL_ROWS = 20_000

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
)
# Maximum number of trie node pairs to expand at once.
_FRONTIER = 1 << 16


@self_contained
def cluster(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id``.

    Rows are connected if their :func:`fingerprints` differ in at most ``max_distance`` bits.
    ``component_id`` is the minimum ``doc_id`` in the connected component; null only if all are.
    ``cell_rows`` limits the number of fingerprints per trie and does not affect the result.
    """
    if not 0 <= max_distance < 64 or shingle_words < 1:
        raise ValueError(
            "max_distance must be from 0 to 63, and shingle_words at least 1"
        )
    doc_fingerprints = materialize(fingerprints(documents, shingle_words))
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    cell_members = _cells(
        distinct_fingerprints.select("fingerprint"), max_distance, cell_rows
    )
    edges = map_partitions(
        cell_members.repartition("cell").sortWithinPartitions("cell"),
        lambda batches: (
            _build_spanning_forest(*cells, max_distance)
            for cells in _rebatch_by_cell(batches)
        ),
        "source bigint, target bigint",
    )
    components = connected_components(materialize(edges)).toDF(
        "fingerprint", "component"
    )
    clusters = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    component_ids = clusters.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    assignments = look_up(clusters, component_ids, "component", ["fingerprint"])
    return look_up(
        doc_fingerprints,
        assignments.select("fingerprint", "component_id"),
        "fingerprint",
        ["doc_id"],
    ).select(*doc_fingerprints.columns, "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each :func:`cluster`.

    Duplicate rows are kept once. If different texts share that id, each of them is kept.
    """
    representatives = cluster(documents, shingle_words, max_distance).filter(
        "doc_id <=> component_id"
    )
    return deduplicate_by_key(
        documents,
        row_key(_text_hash()),
        representatives.select(row_key(col("text_hash"))),
    )


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's ``doc_id``, the ``text_hash`` of its exact text, and its ``fingerprint``.

    Text is ASCII-lowercased and split on ASCII whitespace. Each window of ``shingle_words`` words
    is joined with spaces and hashed with XXH64; a shorter text is one shingle. A bit is set if over
    half of the hashes have it, so a tie gives 0 and a text with no words has fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        text_indices, hashes = _shingle_hashes(batch["text"], shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "fingerprint": _majority_vote_bits(text_indices, hashes, batch.num_rows),
        }

    hashed_docs = documents.select("doc_id", "text", _text_hash().alias("text_hash"))
    return map_slices(
        hashed_docs,
        fingerprint_batch,
        "doc_id bigint, text_hash bigint, fingerprint bigint",
    )


def _text_hash() -> Column:
    return expr("xxhash64(nvl(text, ''))")


def _shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every shingle."""
    words, bounds = split_at_spaces(pc.ascii_lower(texts.cast(pa.string())))
    word_counts = np.diff(bounds)
    shingle_counts = np.where(word_counts > 0, np.maximum(word_counts - size + 1, 1), 0)
    text_indices, starts = expand_ranges(bounds[:-1], bounds[:-1] + shingle_counts)
    ends = np.minimum(starts + size, bounds[1:][text_indices])
    window_words = words.take(expand_ranges(starts, ends)[1])
    shingles = pc.binary_join(
        pa.LargeListArray.from_arrays(sizes_to_bounds(ends - starts), window_words),
        b" ",
    )
    hashes = map(
        xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(_SEED)
    )
    return text_indices, np.fromiter(hashes, "<u8", len(text_indices))


def _majority_vote_bits(
    text_indices: np.ndarray, hashes: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return the bitwise majority of each text's hashes.

    Counting byte values takes 8 passes, whereas counting individual bits would take 64.
    """
    bin_offsets = text_indices * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=num_texts * 256).reshape(
            num_texts, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=num_texts)[:, None]
    )
    return np.packbits(majority_bits, 1, bitorder="little").view("<i8").ravel()


def _cells(prints: DataFrame, max_distance: int, cell_rows: int) -> DataFrame:
    """Return ``cell``, ``fingerprint`` rows; any pair within ``max_distance`` shares a cell."""
    block_masks = expr(f"""transform(sequence(0, {max_distance}), turn -> aggregate(
            filter(
                filter(sequence(0, 63), place -> getbit(varying, place) = 1),
                (place, rank) -> rank % {max_distance + 1} = turn),
            0L, (mask, place) -> mask | shiftleft(1L, place)))""").alias("blocks")
    block_indices = range(max_distance + 1)
    masks = [
        sum(1 << bit for bit in range(i, 64, len(block_indices))) for i in block_indices
    ]
    initial_masks = array(
        *(lit(mask).cast("bigint") for mask in np.uint64(masks).view(np.int64))
    )
    pending = prints.withColumns({"cell": lit(0), "blocks": initial_masks})
    completed = []
    while True:
        cell_members = pending.withColumn("block", explode("blocks")).selectExpr(
            "xxhash64(cell, block, fingerprint & block) AS cell", "fingerprint"
        )
        oversized_cells = materialize(
            cell_members.groupBy("cell")
            .agg(
                count("*").alias("size"),
                expr("bit_or(fingerprint) ^ bit_and(fingerprint)"),
            )
            .toDF("cell", "size", "varying")
            .filter(f"size > {cell_rows} AND bit_count(varying) > {max_distance}")
            .select("cell", block_masks)
        )
        if oversized_cells.isEmpty():
            return reduce(DataFrame.union, completed, cell_members)
        with_masks = materialize(
            look_up(cell_members, oversized_cells, "cell", ["fingerprint"], "left")
        )
        completed.append(
            with_masks.filter("blocks IS NULL").select("cell", "fingerprint")
        )
        pending = with_masks.filter("blocks IS NOT NULL")


def _rebatch_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroup batches sorted by cell so that no cell is split across batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        if last_cell_start := np.searchsorted(buffer[0], buffer[0, -1]):
            yield tuple(buffer[:, :last_cell_start])
            buffer = buffer[:, last_cell_start:]
    if buffer.size:
        yield tuple(buffer)


def _build_spanning_forest(
    cells: np.ndarray, prints: np.ndarray, max_distance: int
) -> Columns:
    """Return edges from each fingerprint to the first one in its component within the cell."""
    order = np.lexsort([prints.view(np.uint64), cells])
    cells, prints = cells[order], prints[order]
    bounds = np.append(np.unique(cells, return_index=True)[1], len(cells))
    roots = np.arange(len(prints))
    for left, right in find_close_pairs(prints.view(np.uint64), bounds, max_distance):
        _union_sets(roots, left, right)
    is_child = roots != np.arange(len(prints))
    return {"source": prints[is_child], "target": prints[roots[is_child]]}


def find_close_pairs(
    prints: np.ndarray, bounds: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Self-join each trie and yield the indices of all pairs within ``max_distance`` bits.

    Each segment of ``prints`` between ``bounds`` must be sorted and distinct, forming a binary trie
    whose nodes are index ranges. Each frontier column is a pair of nodes at the same depth: left
    start and end, right start and end, and the Hamming distance between their prefixes.
    """
    cumulative_ones = [sizes_to_bounds((prints >> bit) & 1) for bit in range(64)]
    roots = np.stack([bounds[:-1], bounds[1:], bounds[:-1], bounds[1:], 0 * bounds[1:]])
    stack = [(63, roots)]
    while stack:
        bit, frontier = stack.pop()
        is_leaf_pair = (frontier[1] - frontier[0] == 1) & (
            frontier[3] - frontier[2] == 1
        )
        left = frontier[0, is_leaf_pair]
        right = frontier[2, is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(prints[left] ^ prints[right]) <= max_distance
        )
        yield left[is_match], right[is_match]
        if bit >= 0:
            children = _child_pairs(
                frontier[:, ~is_leaf_pair], cumulative_ones[bit], max_distance
            )
            offsets = range(0, children.shape[1], _FRONTIER)
            stack.extend(
                (bit - 1, children[:, offset : offset + _FRONTIER])
                for offset in offsets
            )


def _child_pairs(
    frontier: np.ndarray, cumulative_ones: np.ndarray, max_distance: int
) -> np.ndarray:
    a, a_end, b, b_end, distances = frontier
    a_split = a_end - (cumulative_ones[a_end] - cumulative_ones[a])
    b_split = b_end - (cumulative_ones[b_end] - cumulative_ones[b])
    children = np.hstack(
        [
            np.stack([a, a_split, b, b_split, distances]),
            np.stack([a_split, a_end, b_split, b_end, distances]),
            np.stack([a, a_split, b_split, b_end, distances + 1]),
            # Skip nodes paired with themselves, where this would duplicate the pair above.
            np.stack([a_split, a_end, b, b_split, distances + 1])[:, a != b],
        ]
    )
    a, a_end, b, b_end, distances = children
    return children[:, (a < a_end) & (b < b_end) & (distances <= max_distance)]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place; ``roots`` maps each element to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
