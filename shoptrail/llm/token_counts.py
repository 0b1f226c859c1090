"""Token counts per field, line or any other section of a document.

Encoding sections separately gives counts that don't add up, because tokens can cross section
boundaries. Instead, each document is encoded once, as it would be for training. The character spans
of its tokens are then interval-joined with those of its sections. A token that overlaps several
sections is assigned to exactly one, according to a *rule*:

``majority``
    the section with the largest character overlap; ties go to the earlier one
``first``, ``last``
    the first or last section that it overlaps

A token that overlaps no section, such as a field separator, counts only towards the document total.
A token containing part of a multi-byte character spans that whole character.

All results have one row per section: ``doc_id``, the zero-based ``section`` index in text order,
``name``, zero-based character offsets ``start`` and ``end``, ``n_tokens``, ``crossing_tokens``
(assigned tokens that extend beyond the section), and the document total ``doc_tokens``.
"""

import base64
from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sort_array,
    struct,
    transform,
)

from shoptrail.llm.words import code_points
from shoptrail.llm.workers import (
    Columns,
    sizes_to_bounds,
    expand_ranges,
    map_slices,
    to_python_strings,
)

RULES = ("majority", "first", "last")

# Pre-tokenization pattern for byte-level BPE. Whitespace is matched 65,536 characters at a time,
# because tiktoken's regex engine overflows its stack on an unbounded run.
SPLIT_PATTERN = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s{1,65536}(?!\S)|\s+"

_SCHEMA = (
    "doc_id bigint, section int, name string, start bigint, end bigint, "
    "n_tokens bigint, crossing_tokens bigint, doc_tokens bigint"
)


class Spans(NamedTuple):
    """Half-open character ranges with starts and ends both in ascending order."""

    start: np.ndarray
    end: np.ndarray


class _Sections(NamedTuple):
    """Sections of concatenated texts, with the index of the text each belongs to."""

    owners: np.ndarray
    names: pa.Array
    spans: Spans


def count_by_line(
    documents: DataFrame, vocab_path: str, rule: str = "majority"
) -> DataFrame:
    """Count tokens per line, including its newline; the counts sum to ``doc_tokens``.

    ``vocab_path`` is a ``tiktoken`` rank file. A null or empty text is treated as one empty line.
    """
    return _count_tokens(
        documents.select("doc_id", "text"), _line_sections, vocab_path, rule
    )


def count_by_span(
    documents: DataFrame, sections: Column, vocab_path: str, rule: str = "majority"
) -> DataFrame:
    """Count tokens per section, given an array of structs with ``name``, ``start`` and ``end``.

    Sections are clipped to the text, and one that overlaps an earlier one starts where that ends.
    Sections with a null bound are dropped, and a document without sections produces no rows.
    """
    valid_sections = F.filter(
        sections, lambda span: span["start"].isNotNull() & span["end"].isNotNull()
    )
    sortable_sections = transform(
        valid_sections,
        lambda span: struct(
            span["start"].cast("bigint").alias("start"),
            span["end"].cast("bigint").alias("end"),
            span["name"].cast("string").alias("name"),
        ),
    )
    df = documents.select(
        "doc_id", "text", sort_array(sortable_sections).alias("sections")
    )
    return _count_tokens(df, _explicit_sections, vocab_path, rule)


def count_by_field(
    records: DataFrame,
    fields: Sequence[str],
    vocab_path: str,
    separator: str = "\n\n",
    rule: str = "majority",
) -> DataFrame:
    """Count tokens per field after joining ``fields`` with ``separator``; nulls count as empty."""
    values = [coalesce(col(name).cast("string"), lit("")) for name in fields]
    sections, start = [], lit(0)
    for name, value in zip(fields, values):
        end = start + length(value)
        sections.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    documents = records.select(
        "doc_id",
        concat_ws(separator, *values).alias("text"),
        array(*sections).alias("fields"),
    )
    return count_by_span(documents, col("fields"), vocab_path, rule)


def allocate_tokens(
    tokens: Spans, sections: Spans, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Assign tokens to disjoint sections; return total and boundary-crossing counts per section."""
    first = np.searchsorted(tokens.end, sections.start, "right")
    is_nonempty = sections.end > sections.start
    end = np.where(is_nonempty, np.searchsorted(tokens.start, sections.end), first)
    inner_first = np.clip(np.searchsorted(tokens.start, sections.start), first, end)
    inner_end = np.clip(
        np.searchsorted(tokens.end, sections.end, "right"), inner_first, end
    )
    section_indices, token_indices = np.hstack(
        [expand_ranges(first, inner_first), expand_ranges(inner_end, end)]
    )
    overlap = np.minimum(tokens.end[token_indices], sections.end[section_indices])
    overlap -= np.maximum(tokens.start[token_indices], sections.start[section_indices])
    sort_key = {
        "majority": -overlap,
        "first": section_indices,
        "last": -section_indices,
    }[rule]
    order = np.lexsort([section_indices, sort_key, token_indices])
    assigned_sections = section_indices[order][
        np.diff(token_indices[order], prepend=-1) != 0
    ]
    crossing_counts = np.bincount(assigned_sections, minlength=len(first))
    return inner_end - inner_first + crossing_counts, crossing_counts


@lru_cache(maxsize=1)
def load_ranks(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Load a rank file and return its tokenizer and the byte length of each token."""
    with open(path, "rb") as rank_file:
        pairs = (line.split() for line in rank_file if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    byte_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    byte_lengths[list(ranks.values())] = list(map(len, ranks))
    tokenizer = tiktoken.Encoding(
        path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return tokenizer, byte_lengths


def _count_tokens(
    df: DataFrame,
    find_sections: Callable[[pa.RecordBatch, str, np.ndarray], _Sections],
    vocab_path: str,
    rule: str,
) -> DataFrame:
    if rule not in RULES:
        raise ValueError(f"the rule must be one of {', '.join(RULES)}")

    def count_batch(batch: pa.RecordBatch) -> Columns:
        tokenizer, byte_lengths = load_ranks(vocab_path)
        texts = to_python_strings(batch["text"])
        encoded = [
            tokenizer.encode_to_numpy(text, disallowed_special=()) for text in texts
        ]
        joined = "".join(texts)
        text_offsets = sizes_to_bounds(list(map(len, texts)))
        text_indices, names, sections = find_sections(batch, joined, text_offsets)
        tokens = _token_spans(joined, byte_lengths[np.concatenate(encoded)])
        counts, crossing_counts = allocate_tokens(tokens, sections, rule)
        return {
            "doc_id": batch["doc_id"].take(text_indices),
            "section": np.arange(len(text_indices))
            - np.searchsorted(text_indices, text_indices),
            "name": names,
            "start": sections.start - text_offsets[text_indices],
            "end": sections.end - text_offsets[text_indices],
            "n_tokens": counts,
            "crossing_tokens": crossing_counts,
            "doc_tokens": np.array(list(map(len, encoded)))[text_indices],
        }

    return map_slices(df, count_batch, _SCHEMA)


def _token_spans(text: str, byte_lengths: np.ndarray) -> Spans:
    """Convert byte offsets to character offsets by subtracting prior UTF-8 continuation bytes."""
    continuations = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) >> 6 == 0b10)
    offsets = sizes_to_bounds(byte_lengths)
    start = offsets[:-1] - np.searchsorted(continuations, offsets[:-1], "right")
    return Spans(start, offsets[1:] - np.searchsorted(continuations, offsets[1:]))


def _line_sections(_: pa.RecordBatch, joined: str, origins: np.ndarray) -> _Sections:
    line_breaks = np.setdiff1d(
        np.flatnonzero(code_points(joined) == ord("\n")) + 1, origins
    )
    break_bounds = np.searchsorted(line_breaks, origins)
    start = np.insert(line_breaks, break_bounds[:-1], origins[:-1])
    text_indices = np.repeat(np.arange(len(origins) - 1), np.diff(break_bounds) + 1)
    spans = Spans(start, np.append(start[1:], origins[-1]))
    return _Sections(text_indices, pa.repeat("line", len(text_indices)), spans)


def _explicit_sections(batch: pa.RecordBatch, _: str, origins: np.ndarray) -> _Sections:
    sections = batch["sections"].flatten()
    section_counts = batch["sections"].value_lengths().fill_null(0).to_numpy()
    text_indices = np.repeat(np.arange(batch.num_rows), section_counts)
    start, end = (
        origins[text_indices]
        + np.clip(sections.field(name).to_numpy(), 0, np.diff(origins)[text_indices])
        for name in ("start", "end")
    )
    end = np.maximum.accumulate(np.maximum(start, end))
    start = np.maximum(start, np.append(0, end)[:-1])
    return _Sections(text_indices, sections.field("name"), Spans(start, end))
