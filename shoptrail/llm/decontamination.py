"""Detect verbatim and edited copies of benchmark items in a training corpus.

Texts are tokenized into words (runs of letters and digits) and compared case-insensitively.

1. Every word n-gram of a benchmark item is a *seed*. One pass over the corpus counts each seed's
   distinct contexts. Contexts are counted instead of occurrences because a common phrase has many
   contexts, while a leaked item has few no matter how often it was copied.
2. Each item keeps the seeds that are rare relative to the corpus size, plus the rarer half of its
   seeds and the rarer of each adjacent pair, so that seeds cover the whole item. Rarity depends
   only on the corpus, so detection is unaffected by how many other items share the same wording.
3. A second pass extracts the passages around those seeds, which are then joined to the items on
   the seed to form candidate pairs.
4. Smith-Waterman alignment scores each pair, allowing word substitutions, insertions and deletions.
   Items that have the same overlap with a passage share one alignment.

The benchmark can be any size. Only a Bloom filter of its seeds (at most 32 MiB) is broadcast.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    dense_rank,
    explode,
    expr,
    greatest,
    lag,
    lead,
    max_by,
    posexplode,
    struct,
)

from shoptrail.llm.words import LETTERS_AND_DIGITS, Words, mix_hashes, split_words
from shoptrail.llm.workers import (
    Columns,
    sizes_to_bounds,
    expand_ranges,
    map_slices,
    to_python_strings,
)
from shoptrail.operators.skew import look_up
from shoptrail.sources.scratch import materialize, self_contained

MATCH, MISMATCH, GAP = 2, -1, -1

# Long items are split into sliding windows of this many words, with 50% overlap.
_WINDOW_WORDS = 96
# A passage is a segment of this many words containing a seed, plus one segment on each side.
_SEGMENT_WORDS = 128
_MAX_FILTER_BITS = 28
_ALIGNMENT_BATCH_SIZE = 256
# Each alignment cell is packed as score * _SCORE_UNIT + the start word's index in the passage.
_SCORE_UNIT = 1024


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching a benchmark item.

    An alignment must score at least as high as a verbatim match of ``share`` of the item. That
    length is capped at ``enough_words`` and has a minimum of ``least_words`` (or the whole item, if
    shorter). Items shorter than ``seed_words`` never match. Regardless of the item's other seeds, a
    seed is rare if it has at most ``rare_contexts`` contexts, or ``rare_share`` per corpus word.
    A copy with more than ``seed_words`` consecutive intact words is found however common they are.
    """

    share: float = 0.5
    least_words: int = 8
    enough_words: int = 13
    seed_words: int = 3
    rare_contexts: int = 16
    rare_share: float = 5e-6


@self_contained
def find_copies(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Return one row per (``doc_id``, ``item_id``) where the document contains a copy of the item.

    Each row describes the best alignment (the earliest on ties): ``similarity`` (1 for a full item,
    or a full window of a long one), ``score``, and 0-based character offsets ``start`` and ``end``.
    Null and empty texts on either side never match, and rows sharing an id are treated as one.
    """
    texts = documents.select("doc_id", "text")
    windows = materialize(
        _build_windows(benchmark.select("item_id", "text"), criteria.seed_words)
    )
    seeds = materialize(_select_rare_seeds(texts, windows, criteria))
    passages = materialize(
        _find_candidate_passages(texts, _build_bloom_filter(seeds), criteria.seed_words)
    )
    # Passages and windows are keyed by content hash, so duplicates are joined and aligned once.
    passage_seeds = passages.select(
        "passage", explode("seeds").alias("seed")
    ).distinct()
    pairs = look_up(passage_seeds, seeds, "seed", ["passage"]).drop("seed").distinct()
    pairs = materialize(pairs.sortWithinPartitions("passage"))
    pairs = look_up(
        pairs, windows.select("window", "item_text").distinct(), "window", ["passage"]
    )
    pairs = look_up(
        pairs, passages.select("passage", "text").distinct(), "passage", ["window"]
    )
    aligned = materialize(_align(pairs, criteria))
    hits = look_up(
        aligned, windows.select("window", "item_id").distinct(), "window", ["passage"]
    )
    match_expr = f"""struct(
        score / ({MATCH} * words) AS similarity, score, origin + start AS start, origin + end AS end
    )"""
    sort_key = "(match.similarity, match.score, -match.start, -match.end)"
    return (
        look_up(
            passages.select("doc_id", "passage", "origin"), hits, "passage", ["doc_id"]
        )
        .select("doc_id", "item_id", expr(match_expr).alias("match"))
        .groupBy("doc_id", "item_id")
        .agg(max_by("match", expr(sort_key)).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Drop documents that match a benchmark item, using a null-safe anti-join on ``doc_id``."""
    matches = find_copies(documents, benchmark, criteria)
    return documents.join(
        matches, documents["doc_id"].eqNullSafe(matches["doc_id"]), "anti"
    )


def smith_waterman(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compute the best local alignment between corresponding rows of ``items`` and ``passages``.

    Returns the score and the start and end word offsets in the passage. Inputs are word hashes
    padded with 0, which never matches. All pairs are processed together, one item word at a time.
    The gap penalty is linear, so gaps along the passage reduce to a cumulative maximum.
    """
    n_pairs, width = passages.shape
    initial = np.arange(width + 1, dtype=np.int32)
    gap_costs = -GAP * _SCORE_UNIT * initial
    scores = np.int32([MISMATCH, MATCH]) * _SCORE_UNIT
    cells = np.tile(initial, (n_pairs, 1))
    best = cells.copy()
    for word in items.T[:, :, None]:
        diagonal = cells[:, :-1] + np.where(
            (passages == word) & (word != 0), scores[1], scores[0]
        )
        cells[:, 1:] = np.maximum(diagonal, cells[:, 1:] + GAP * _SCORE_UNIT)
        cells = (
            np.maximum.accumulate(np.maximum(cells, initial) + gap_costs, axis=1)
            - gap_costs
        )
        np.maximum(best, cells, out=best)
    end = (best // _SCORE_UNIT).argmax(1)
    return *np.divmod(best[np.arange(n_pairs), end], _SCORE_UNIT), end


def _tokenize(texts: list[str]) -> Words:
    return split_words(texts, LETTERS_AND_DIGITS, fold_case=True)


def _hash_ngrams(words: Words, n: int) -> np.ndarray:
    """Hash the n-gram starting at each word, including n-grams that cross text boundaries."""
    return mix_hashes(*(np.roll(words.hashes, -shift) for shift in range(n))).view(
        np.int64
    )


def _extract_excerpts(
    texts: list[str],
    words: Words,
    text_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[list[str], np.ndarray]:
    """Return the substring for each word range and its character offset in the source text."""
    text_offsets = words.origins[text_idx]
    char_starts = words.start[starts] - text_offsets
    char_ends = words.end[ends - 1] - text_offsets
    return [
        texts[i][a:b] for i, a, b in zip(text_idx, char_starts, char_ends)
    ], char_starts


def _build_windows(items: DataFrame, n: int) -> DataFrame:
    def process_batch(batch: pa.RecordBatch) -> Columns:
        texts = to_python_strings(batch["text"])
        words = _tokenize(texts)
        stride = _WINDOW_WORDS // 2
        bounds = words.bounds()
        lengths = np.diff(bounds)
        counts = np.where(lengths >= n, np.maximum(-(-lengths // stride) - 1, 1), 0)
        text_idx, win_idx = expand_ranges(np.zeros_like(counts), counts)
        ends = np.minimum(
            bounds[text_idx] + win_idx * stride + _WINDOW_WORDS, bounds[text_idx + 1]
        )
        starts = np.maximum(ends - _WINDOW_WORDS, bounds[text_idx])
        seeds = _hash_ngrams(words, n)[expand_ranges(starts, ends - n + 1)[1]]
        return {
            "item_id": batch["item_id"].take(text_idx),
            "item_text": _extract_excerpts(texts, words, text_idx, starts, ends)[0],
            "seeds": pa.ListArray.from_arrays(
                sizes_to_bounds(ends - starts - n + 1), seeds
            ),
        }

    windows = map_slices(
        items, process_batch, "item_id bigint, item_text string, seeds array<bigint>"
    )
    return windows.withColumn("window", expr("unhex(md5(item_text))"))


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter with 3 bits set and 16+ 64-bit slots per ``seed``, up to a cap."""
    n_slots = 1 << min(seeds.count().bit_length() + 4, _MAX_FILTER_BITS - 6)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {bit}) & 63))" for bit in (20, 26, 32)
    )
    slot_masks = (
        seeds.groupBy(expr(f"shiftright(seed, 40) & {n_slots - 1} AS slot"))
        .agg(expr(f"bit_or({mask}) AS marks"))
        .toArrow()
    )
    bloom = np.zeros(n_slots, np.int64)
    bloom[slot_masks["slot"].to_numpy()] = slot_masks["marks"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bloom)


def _probe_bloom_filter(
    words: Words, bloom: np.ndarray, n: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start position and hash of each n-gram that passes the filter."""
    ngrams = _hash_ngrams(words, n)
    masks = bloom.take((ngrams >> 40) & (len(bloom) - 1))
    starts = np.arange(len(ngrams))
    for bit in (20, 26, 32):
        is_hit = (masks >> ((ngrams >> bit) & 63)) & 1 == 1
        starts = starts[is_hit]
        ngrams = ngrams[is_hit]
        masks = masks[is_hit]
    bounds = words.bounds()
    text_idx = np.searchsorted(bounds, starts, "right") - 1
    in_bounds = starts + n <= bounds[text_idx + 1]
    return text_idx[in_bounds], starts[in_bounds], ngrams[in_bounds]


def _select_rare_seeds(
    texts: DataFrame, windows: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    seeds = windows.select("window", posexplode("seeds").alias("place", "seed"))
    seeds = materialize(seeds.distinct())
    bloom = _build_bloom_filter(seeds)
    n = criteria.seed_words

    def process_batch(batch: pa.RecordBatch) -> Columns:
        words = _tokenize(to_python_strings(batch["text"]))
        text_idx, starts, hits = _probe_bloom_filter(words, bloom.value, n)
        bounds = words.bounds()
        prev_word = words.hashes[starts - 1] * (starts > bounds[text_idx])
        next_word = words.hashes.take(starts + n, mode="clip") * (
            starts + n < bounds[text_idx + 1]
        )
        # Append a null-seed row with the word count to avoid another pass over the corpus.
        is_count_row = np.arange(len(hits) + 1) == len(hits)
        return {
            "seed": pa.array(np.append(hits, 0), mask=is_count_row),
            "context": np.append(mix_hashes(prev_word, next_word).view(np.int64), 0),
            "words": is_count_row * len(words.hashes),
        }

    counts = materialize(
        map_slices(
            texts.select("text"),
            process_batch,
            "seed bigint, context bigint, words bigint",
        )
        .unionByName(seeds.select("seed"), allowMissingColumns=True)
        .groupBy("seed")
        .agg(approx_count_distinct("context", 0.1), F.sum("words"))
        .toDF("seed", "contexts", "words")
    )
    corpus_words = counts.agg(F.sum("words")).first()[0] or 0
    max_contexts = max(criteria.rare_contexts, criteria.rare_share * corpus_words)
    window_spec = Window.partitionBy("window")
    rarity = struct("contexts", "seed")
    position_spec = window_spec.orderBy("place")
    neighbours = lag(rarity).over(position_spec), lead(rarity).over(position_spec)
    return (
        look_up(seeds, counts.drop("words"), "seed", ["window"])
        .withColumn("rank", dense_rank().over(window_spec.orderBy(rarity)))
        .withColumn("half", F.max("rank").over(window_spec) / 2)
        .withColumn("covers", rarity <= greatest(*neighbours))
        .filter(f"contexts <= {max_contexts} OR rank <= half + 1 OR covers")
        .select("seed", "window")
        .distinct()
    )


def _find_candidate_passages(texts: DataFrame, bloom: Broadcast, n: int) -> DataFrame:
    def process_batch(batch: pa.RecordBatch) -> Columns:
        batch_texts = to_python_strings(batch["text"])
        words = _tokenize(batch_texts)
        text_idx, positions, seeds = _probe_bloom_filter(words, bloom.value, n)
        bounds = words.bounds()
        segment_starts = positions - (positions - bounds[text_idx]) % _SEGMENT_WORDS
        unique_starts, first_hits = np.unique(segment_starts, return_index=True)
        text_idx = text_idx[first_hits]
        starts = np.maximum(unique_starts - _SEGMENT_WORDS, bounds[text_idx])
        ends = np.minimum(unique_starts + 2 * _SEGMENT_WORDS, bounds[text_idx + 1])
        excerpts, offsets = _extract_excerpts(
            batch_texts, words, text_idx, starts, ends
        )
        return {
            "doc_id": batch["doc_id"].take(text_idx),
            "origin": offsets,
            "text": excerpts,
            "seeds": pa.ListArray.from_arrays(np.append(first_hits, len(seeds)), seeds),
        }

    schema = "doc_id bigint, origin bigint, text string, seeds array<bigint>"
    return map_slices(texts, process_batch, schema).withColumn(
        "passage", expr("unhex(md5(text))")
    )


def _to_padded_matrix(words: Words) -> np.ndarray:
    bounds = words.bounds()
    rows, positions = expand_ranges(bounds[:-1], bounds[1:])
    matrix = np.zeros((len(bounds) - 1, np.diff(bounds).max()), np.uint64)
    matrix[rows, positions - bounds[rows]] = words.hashes[positions]
    return matrix


def _deduplicate_texts(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the tokenized distinct texts and each input text's index into them."""
    encoded = texts.dictionary_encode()
    return _tokenize(to_python_strings(encoded.dictionary)), encoded.indices.to_numpy()


def _mask_unmatched_words(
    items: np.ndarray, passages: Words, passage_idx: np.ndarray
) -> np.ndarray:
    """Zero out item words missing from the passage and left-shift each item to its first match.

    Masked words could not have matched, so the result aligns exactly like the original item.
    """
    passage_keys = mix_hashes(passages.hashes, passages.owners().astype(np.uint64))
    in_passage = np.isin(
        mix_hashes(items, passage_idx.astype(np.uint64)[:, None]), passage_keys
    )
    rows, positions = np.nonzero(in_passage)
    masked = np.zeros_like(items)
    masked[rows, positions - in_passage.argmax(1)[rows]] = items[rows, positions]
    return masked


def _align_distinct_pairs(
    items: np.ndarray, passages: np.ndarray, passage_idx: np.ndarray
) -> np.ndarray:
    """Run :func:`smith_waterman` on each masked item and its passage, once per distinct pair."""
    pairs = np.column_stack([passage_idx.astype(np.uint64), items])
    _, unique_idx, inverse_idx = np.unique(
        pairs, axis=0, return_index=True, return_inverse=True
    )
    results = np.zeros((3, len(pairs)), np.int64)
    for start in range(0, len(unique_idx), _ALIGNMENT_BATCH_SIZE):
        chunk = unique_idx[start : start + _ALIGNMENT_BATCH_SIZE]
        results[:, chunk] = smith_waterman(items[chunk], passages[passage_idx[chunk]])
    return results[:, unique_idx[inverse_idx.ravel()]]


def _align(candidates: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Align candidate (passage, window) pairs and keep those that meet the score threshold."""

    def process_batch(batch: pa.RecordBatch) -> Columns:
        items, item_idx = _deduplicate_texts(batch["item_text"])
        passages, passage_idx = _deduplicate_texts(batch["text"])
        lengths = np.diff(items.bounds())[item_idx]
        min_words = np.maximum(
            criteria.share * lengths, np.minimum(lengths, criteria.least_words)
        )
        min_words = np.minimum(min_words, criteria.enough_words)
        masked = _mask_unmatched_words(
            _to_padded_matrix(items)[item_idx], passages, passage_idx
        )
        # Prune pairs early: the number of shared words gives an upper bound on the score.
        rows = np.flatnonzero(np.count_nonzero(masked, axis=1) >= min_words)
        indices = passage_idx[rows]
        score, start, end = _align_distinct_pairs(
            masked[rows], _to_padded_matrix(passages), indices
        )
        bounds = passages.bounds()[indices]
        offsets = passages.origins[indices]
        return {
            "passage": batch["passage"].take(rows),
            "window": batch["window"].take(rows),
            "words": lengths[rows],
            "score": score,
            "start": passages.start[bounds + start] - offsets,
            "end": passages.end[bounds + end - 1] - offsets,
            "copy": score >= MATCH * min_words[rows],
        }

    schema = (
        "passage binary, window binary, words int, score int, start bigint, end bigint"
    )
    return (
        map_slices(candidates, process_batch, f"{schema}, copy boolean")
        .filter("copy")
        .drop("copy")
    )
