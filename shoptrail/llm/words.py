"""Vectorized word tokenization, word hashing and hashed character n-grams for batches of text."""

from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from shoptrail.llm.workers import sizes_to_bounds, expand_ranges

# Character classes that can define a word.
NON_WHITESPACE = r"\S"
LETTERS = r"[\p{L}\p{M}]"
LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]"
# These scripts don't separate words with spaces, so each character is treated as a word.
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"

_SEPARATES, _JOINS, _STANDS_ALONE = range(3)
_CODE_POINTS = 0x110000
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """The words in a batch of texts. ``start``, ``end`` and ``origins`` index into ``codes``."""

    codes: np.ndarray
    origins: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray

    def bounds(self) -> np.ndarray:
        """Return the index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.start, self.origins)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.origins) - 1), np.diff(self.bounds()))

    def take(self, indices: np.ndarray) -> "Words":
        """Select the words at ``indices``, which may be in any order."""
        return self._replace(
            start=self.start[indices],
            end=self.end[indices],
            hashes=self.hashes[indices],
        )

    def distinct(self) -> tuple["Words", np.ndarray]:
        """Return the unique words and the index of each original word among them."""
        inverse, unique_hashes = pd.factorize(self.hashes)
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[inverse] = np.arange(len(inverse))
        return self.take(unique_indices), inverse


class Bags(NamedTuple):
    """A non-empty bag of hash buckets per word. Bucket 0 is padding and must have zero weight."""

    buckets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_columns(cls, columns: list[np.ndarray]) -> "Bags":
        """Build equal-sized bags with one bucket from each column."""
        return cls(
            np.stack(columns, 1).ravel(), np.arange(len(columns[0]) + 1) * len(columns)
        )

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Sum the columns of ``table`` indexed by each bag, returning one column per bag."""
        return np.stack(
            [sum_segments(row.take(self.buckets), self.bounds) for row in table]
        )

    def scatter(self, values: np.ndarray, num_buckets: int) -> np.ndarray:
        """Scatter-add each bag's column into its buckets; the transpose of :meth:`sums`."""
        bag_sizes = np.diff(self.bounds)
        table = np.stack(
            [
                np.bincount(self.buckets, row.repeat(bag_sizes), num_buckets)
                for row in values
            ]
        )
        table[:, 0] = 0
        return table


def split_words(texts: list[str], characters: str, fold_case: bool) -> Words:
    """Split texts into maximal runs of ``characters``, each with a 64-bit polynomial hash."""
    codes = code_points("\n".join(["", *texts, ""]))
    kinds = _character_kinds(characters).take(codes)
    if fold_case:
        codes = _lowercase_table().take(codes)
    is_word_char = kinds != _SEPARATES
    is_joinable = kinds == _JOINS
    is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
    start = np.flatnonzero(is_word_char[1:] & is_boundary) + 1
    end = np.flatnonzero(is_word_char[:-1] & is_boundary) + 1
    prefix_sums = _powers(_BASE, len(codes))
    np.cumsum(np.multiply(prefix_sums, codes, out=prefix_sums), out=prefix_sums)
    hashes = (prefix_sums[end - 1] - prefix_sums[start - 1]) * _powers(
        _INVERSE_BASE, len(codes)
    )[start]
    return Words(
        codes,
        sizes_to_bounds([len(text) + 1 for text in texts]) + 1,
        start,
        end,
        mix_hashes(hashes),
    )


def split_at_spaces(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split on ASCII whitespace and return the UTF-8 words and each text's word bounds."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.cast(pa.binary()).filter(non_empty),
        sizes_to_bounds(non_empty)[tokens.offsets],
    )


def character_ngrams(words: Words, min_n: int, max_n: int, bits: int) -> Bags:
    """Return the hashed character n-grams of each word, padded with a space on both sides."""
    bounds = sizes_to_bounds(words.end - words.start + 2)
    codes = words.codes.take(expand_ranges(words.start - 1, words.end + 1)[1])
    codes[bounds[:-1]] = codes[bounds[1:] - 1] = ord(" ")
    remaining_chars = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(codes))
    buckets = np.empty((len(codes), max_n - min_n + 1), np.intp)
    rolling_hash = np.ones(len(codes), np.uint32)
    for n in range(1, max_n + 1):
        rolling_hash = (rolling_hash ^ np.roll(codes, 1 - n)) * np.uint32(_BASE >> 32)
        if n >= min_n:
            buckets[:, n - min_n] = (rolling_hash >> (32 - bits)) * (
                remaining_chars >= n
            )
    return Bags(buckets.ravel(), bounds * buckets.shape[1])


def mix_hashes(hashes: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Mix the bits of 64-bit values, combining any ``others`` into an order-sensitive hash."""
    for values in (*others, 0):
        hashes = (hashes ^ (hashes >> 32)) * np.uint64(_BASE) + values
    return hashes


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each mixed hash to one of ``2 ** bits`` buckets."""
    return (hashes >> (64 - bits)).astype(np.intp)


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` delimited by ``bounds``. Segments may be empty."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    non_empty = bounds[1:] > bounds[:-1]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return sums


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _powers(base: int, count: int) -> np.ndarray:
    block_size = 1024
    low_powers = np.cumprod(np.full(block_size, base, np.uint64))
    high_powers = np.cumprod(np.full(count // block_size + 1, low_powers[-1]))
    return np.multiply.outer(high_powers, low_powers).ravel()[:count]


def _all_characters() -> str:
    return (
        np.arange(_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )


@cache
def _character_kinds(characters: str) -> np.ndarray:
    kinds = np.full(_CODE_POINTS, _SEPARATES, np.uint8)
    for pattern, kind in (
        (characters, _JOINS),
        (f"(?={characters}){_UNSPACED_SCRIPTS}", _STANDS_ALONE),
    ):
        for match in regex.finditer(f"(?:{pattern})+", _all_characters()):
            kinds[match.start() : match.end()] = kind
    return kinds


@cache
def _lowercase_table() -> np.ndarray:
    """Map each code point to a single lowercase code point, so text offsets are preserved."""
    table = np.arange(_CODE_POINTS, dtype=np.uint32)
    for match in regex.finditer(r"\p{Changes_When_Lowercased}", _all_characters()):
        table[match.start()] = ord(match[0].lower()[0])
    return table
