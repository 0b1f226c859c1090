"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import os
from collections.abc import Callable
from functools import lru_cache
from string import ascii_letters, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shoptrail.llm.words import split_at_spaces
from shoptrail.llm.workers import sizes_to_bounds, split_by_size, to_python_strings

# Token ids are passed between operators as binary values with this dtype.
ID_TYPE = np.dtype("<u4")

# Size limit of each worker's cache of words and their token ids.
_MEMORY_BYTES = 24 << 20
# Input bytes per tokenizer call, limited because the library uses far more memory than its input.
_CALL_BYTES = 2048
# Uncached words are joined with this rare word and encoded together to reduce per-call overhead.
_DELIMITER = "^"
_PROBE_TEXT = (
    " It's  3.14, \t(naïve)\r\n\nΟΔΟΣ \u0301e 語\x0b-\x0c- Of the, End. A. x.. "
)
_CAPITALS, _LETTERS, _STOPS = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (ascii_uppercase, ascii_letters, ".,")
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file in a directory available on every node.

    The directory defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder of {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


class Encoder:
    """Encodes texts without truncating them or adding special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words, so
    each distinct word is encoded only once, which is several times faster. A probe text determines
    whether the tokenizer supports this, and whether it also supports :func:`_normalize_words`.
    """

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = max(self.tokenizer.get_vocab().values()) + 1
        self._divider = self._encode(_DELIMITER)
        self.splitter = next(
            filter(self._allows, [_normalize_words, split_at_spaces]), None
        )
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``eos_id`` after each text, and the text offsets."""
        if self.splitter:
            words, word_bounds = self.splitter(texts)
            dict_array = words.dictionary_encode()
            parts = self._recall(dict_array.dictionary).take(dict_array.indices)
        else:
            word_bounds = np.arange(len(texts) + 1)
            parts = self._encode_each(to_python_strings(texts))
        _, offsets, data = parts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[word_bounds] // ID_TYPE.itemsize
        ids = np.frombuffer(data, ID_TYPE, bounds[-1])
        return np.insert(ids, bounds[1:], eos_id), bounds + np.arange(len(bounds))

    def _allows(
        self, splitter: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    ) -> bool:
        words = to_python_strings(splitter(pa.array([_PROBE_TEXT]))[0])
        per_word_ids = np.concatenate(list(map(self._encode, words)))
        return len(self._divider) == 1 and np.array_equal(
            per_word_ids, self._encode(_PROBE_TEXT)
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up token ids for distinct words in the cache, encoding any misses."""
        positions = pc.index_in(self._words, value_set=words)
        hit_idx = positions.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        new_words = words.take(miss_idx)
        batches = split_by_size(pc.binary_length(new_words), _CALL_BYTES)
        new_ids = [self._encode_words(new_words[start:end]) for start, end in batches]
        ids = pa.concat_arrays([self._ids.filter(positions.is_valid()), *new_ids])
        # Frequent words tend to appear early, so stop caching when full instead of evicting.
        if self._words.nbytes + self._ids.nbytes < _MEMORY_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return ids.take(np.argsort(np.concatenate([hit_idx, miss_idx])))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        joined = f" {_DELIMITER} ".encode().join(words.to_numpy(zero_copy_only=False))
        ids = self._encode(joined.decode(errors="replace"))
        delimiter_idx = np.flatnonzero(ids == self._divider)
        if len(delimiter_idx) != len(words) - 1:
            return self._encode_each(to_python_strings(words))
        sizes = np.diff(delimiter_idx, prepend=-1, append=len(ids)) - 1
        return to_binary_array(np.delete(ids, delimiter_idx), sizes_to_bounds(sizes))

    def _encode_each(self, texts: list[str]) -> pa.Array:
        encoded = list(map(self._encode, texts))
        return to_binary_array(
            np.concatenate(encoded), sizes_to_bounds(list(map(len, encoded)))
        )

    def _encode(self, text: str) -> np.ndarray:
        [encoding] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)


def _normalize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split into words, lowercasing the first letter and separating a trailing period or comma.

    This greatly reduces the number of distinct words in prose. Only ASCII characters adjacent to
    ASCII letters are affected, so Unicode normalisation cannot apply.
    """
    words, bounds = split_at_spaces(texts)
    offsets = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1)
    data = np.frombuffer(words.buffers()[2], np.uint8).copy()
    candidate_idx = np.flatnonzero(np.diff(offsets) > 1)
    first = offsets[candidate_idx]
    last = offsets[candidate_idx + 1] - 1
    data[first[_CAPITALS[data[first]] & _LETTERS[data[first + 1]]]] += ord("a") - ord(
        "A"
    )
    has_trailing_punct = _STOPS[data[last]] & _LETTERS[data[last - 1]]
    offsets = np.insert(
        offsets, candidate_idx[has_trailing_punct] + 1, last[has_trailing_punct]
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    normalized = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return normalized, bounds + np.searchsorted(
        candidate_idx[has_trailing_punct], bounds
    )


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    """Load the encoder for a vocabulary file, cached on each worker across tasks."""
    return Encoder(path)


def to_binary_array(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split token ids at ``bounds`` and return the slices as an Arrow binary array."""
    buffers = (
        bounds.astype(np.int64) * ID_TYPE.itemsize,
        np.ascontiguousarray(ids, ID_TYPE),
    )
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, *map(pa.py_buffer, buffers)]
    )
