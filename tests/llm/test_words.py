"""Tests that the vectorized text helpers match plain Python string operations."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import words, workers

text_lists = st.lists(st.text("ab AÉé1,.\n\t火\u00a0\x00😀", max_size=30), max_size=5)
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(text_lists)
def test_split_words_matches_regex_and_hashes_consistently(texts):
    result = words.split_words(texts, words.LETTERS_AND_DIGITS, fold_case=True)
    text_offsets = result.origins[result.owners()]
    spans = zip(result.owners(), result.start - text_offsets, result.end - text_offsets)
    tokens = [texts[text_index][start:end].lower() for text_index, start, end in spans]
    assert tokens == regex.findall(r"火|[abé1]+", " ".join(texts).lower())
    assert (
        len(set(tokens))
        == len(set(result.hashes))
        == len(set(zip(tokens, result.hashes)))
    )


@hypothesis_settings
@given(text_lists)
def test_split_at_spaces_matches_bytes_split(texts):
    tokens, offsets = words.split_at_spaces(
        pa.array([None, *texts, None], pa.string())[1:]
    )
    tokens_per_text = [
        tokens[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ]
    assert tokens_per_text == [text.encode().split() for text in [*texts, ""]]


def test_character_ngrams_are_independent_of_word_position():
    result = words.split_words(["tea pot,tea", "a"], words.LETTERS, fold_case=True)
    buckets, offsets = words.character_ngrams(result, 2, 3, bits=20)
    tea, pot, tea_again, a = (
        sorted(bag[bag > 0]) for bag in np.split(buckets, offsets[1:-1])
    )
    assert tea == tea_again != pot and (len(tea), len(a)) == (7, 3)


def test_split_by_size_respects_limit_except_for_oversized_elements():
    assert list(workers.split_by_size([3, 3, 9, 0, 5, 2], 6)) == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_replaces_invalid_utf8_bytes():
    invalid_utf8 = pa.array([b"a\xffb", None]).view(pa.string())
    assert workers.to_python_strings(invalid_utf8) == ["a\ufffdb", ""]
