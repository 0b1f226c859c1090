"""Word-level language identification with a linear-chain conditional random field (CRF).

A word is a run of letters. Its features are its prefixes, suffixes, character n-grams and
frequency in each language's lexicon. Learned transition scores link adjacent words, so the
predicted language can switch anywhere but rarely does for a single ambiguous word.

Only document-level labels are available, so the CRF is trained on synthetic code-switched
sequences, built by concatenating word spans from documents with different labels.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shoptrail.llm.chain import forward_backward
from shoptrail.llm.fitting import Adam, sample_texts
from shoptrail.llm.words import (
    LETTERS,
    Bags,
    Words,
    hash_to_bucket,
    character_ngrams,
    mix_hashes,
    split_words,
    sum_segments,
)
from shoptrail.llm.workers import Columns, expand_ranges, map_slices, to_python_strings

UNDETERMINED = "und"

_HASH_BITS = 16
_MAX_NGRAM_LENGTH = 3
_AFFIX_LENGTHS = (3, 4, 5)
# Minimum occurrences in the sample for a word to be included in a language's lexicon.
_LEXICON_COUNT = 3
# Number of word spans sampled per language in each training step.
_RUNS_PER_STEP = 128
_LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    """A trained CRF for language identification.

    ``bands`` holds each ``lexicon`` word's frequency band per language, or 0 if absent.
    ``openings`` holds the start score of each language, based on its share of the documents.
    """

    languages: list[str]
    lexicon: pd.Index
    bands: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    openings: np.ndarray

    def features(self, words: Words) -> list[Bags]:
        """Return each word's hashed n-gram, affix and frequency-band features."""
        bands = self.bands[:, self.lexicon.get_indexer(words.hashes)].astype(np.uint64)
        hashes = [mix_hashes(band + 1, lang_idx) for lang_idx, band in enumerate(bands)]
        word_lengths = words.end - words.start
        for side, (boundary, direction) in enumerate(
            [(words.start, 1), (words.end - 1, -1)]
        ):
            affix_hash = np.full(len(word_lengths), side + 1, np.uint64)
            for offset in range(max(_AFFIX_LENGTHS)):
                char_codes = words.codes.take(
                    boundary + direction * offset, mode="clip"
                ) * (offset < word_lengths)
                affix_hash = mix_hashes(affix_hash + char_codes)
                if offset + 1 in _AFFIX_LENGTHS:
                    hashes.append(affix_hash)
        fixed_features = Bags.of_columns(
            [hash_to_bucket(column, _HASH_BITS) for column in hashes]
        )
        return [
            character_ngrams(words, 1, _MAX_NGRAM_LENGTH, _HASH_BITS),
            fixed_features,
        ]

    def label(self, texts: list[str]) -> tuple[Words, np.ndarray]:
        """Return the words in ``texts`` and their language probabilities, one column per word."""
        words = _tokenize(texts)
        unique_words, inverse = words.distinct()
        scores = sum(
            bags.sums(self.weights) for bags in self.features(unique_words)
        ).take(inverse, 1)
        is_start = np.diff(words.owners(), prepend=-1) != 0
        scores[:, is_start] += self.openings[:, None]
        return words, forward_backward(scores, self.transitions, is_start).labels


def train(
    labelled_df: DataFrame,
    max_rows: int = 4000,
    max_chars: int = 4_000_000,
    steps: int = 120,
) -> LanguageModel:
    """Train a CRF on the ``text`` of documents with a non-null ``lang``.

    Samples at most ``max_rows`` whole texts and ``max_chars`` characters in total, split evenly
    across languages. If there are no labelled words, the model's only language is ``und``.
    """
    sample = sample_texts(
        labelled_df.selectExpr("lang AS label", "text"), max_rows, max_chars
    )
    words = _tokenize(sample.texts)
    bounds = words.bounds()
    doc_indices = words.owners()
    labels_with_words = [
        label for label, word_count in zip(sample.labels, np.diff(bounds)) if word_count
    ]
    languages = sorted(set(labels_with_words)) or [UNDETERMINED]
    labels = pd.Index(languages).get_indexer(sample.labels)[doc_indices]
    model = LanguageModel(
        languages,
        *_build_lexicon(words, labels, len(languages)),
        weights=np.zeros((len(languages), 1 << _HASH_BITS), np.float32),
        transitions=np.zeros((len(languages), len(languages)), np.float32),
        openings=np.log([sample.totals.get(name, 1) for name in languages]),
    )
    optimiser = Adam(
        [model.weights, model.transitions], rate=0.08, steps=steps, floor=0.3
    )
    rng = np.random.default_rng(0)
    indices_by_lang = [
        np.flatnonzero(labels == label) for label in range(len(languages))
    ]
    text_ends = bounds[1:][doc_indices]
    for _ in range(steps if len(languages) > 1 else 0):
        word_indices, is_start = _sample_mixed_sequences(
            rng, indices_by_lang, text_ends
        )
        optimiser.descend(
            _compute_gradients(
                model, words.take(word_indices), labels[word_indices], is_start
            )
        )
    return model


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's main language, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the expected fraction of words in that language; ties are broken alphabetically.
    Null texts and texts without letters get ``und`` with a score of 0.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        words, probs = broadcast_model.value.label(to_python_strings(batch["text"]))
        bounds = words.bounds()
        word_counts = np.diff(bounds)
        expected_counts = np.stack(
            [sum_segments(row.astype(float), bounds) for row in probs]
        )
        languages = np.array([*broadcast_model.value.languages, UNDETERMINED], object)
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": languages[
                np.where(word_counts > 0, expected_counts.argmax(0), -1)
            ],
            "score": np.minimum(
                expected_counts.max(0) / np.maximum(word_counts, 1), 1.0
            ),
        }

    input_df = documents.select("doc_id", "text")
    return map_slices(
        input_df, predict_batch, "doc_id bigint, lang_pred string, score double"
    )


def detect_spans(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per maximal span of words with the same predicted language.

    ``start`` and ``end`` are zero-based character offsets, and ``score`` is the mean word
    probability. Texts without letters produce no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def detect_batch_spans(batch: pa.RecordBatch) -> Columns:
        words, probs = broadcast_model.value.label(to_python_strings(batch["text"]))
        doc_indices = words.owners()
        predictions = probs.argmax(0)
        span_starts = np.flatnonzero(
            np.diff(doc_indices, prepend=-1) | np.diff(predictions, prepend=-1)
        )
        bounds = np.append(span_starts, len(predictions))
        doc_offsets = words.origins[doc_indices[span_starts]]
        return {
            "doc_id": batch["doc_id"].take(doc_indices[span_starts]),
            "start": words.start[span_starts] - doc_offsets,
            "end": words.end[bounds[1:] - 1] - doc_offsets,
            "lang": np.array(broadcast_model.value.languages, object)[
                predictions[span_starts]
            ],
            "score": sum_segments(probs.max(0).astype(float), bounds) / np.diff(bounds),
        }

    schema = "doc_id bigint, start bigint, end bigint, lang string, score double"
    return map_slices(documents.select("doc_id", "text"), detect_batch_spans, schema)


def _tokenize(texts: list[str]) -> Words:
    return split_words(
        [text if _LETTER.search(text) else "" for text in texts], LETTERS, True
    )


def _build_lexicon(
    words: Words, labels: np.ndarray, num_languages: int
) -> tuple[pd.Index, np.ndarray]:
    """Return frequent words and their frequency bands; the last column is for unknown words."""
    unique_words, inverse = words.distinct()
    counts = np.zeros((num_languages, len(unique_words.hashes)), np.int32)
    np.add.at(counts, (labels, inverse), 1)
    totals = counts.sum(1, keepdims=True)
    is_frequent = (counts >= _LEXICON_COUNT).any(0)
    counts = counts[:, is_frequent]
    bands = (1 + np.log(totals / np.maximum(counts, 1))) * (counts >= _LEXICON_COUNT)
    return pd.Index(unique_words.hashes[is_frequent]), np.pad(
        bands.astype(np.uint8), ((0, 0), (0, 1))
    )


def _sample_mixed_sequences(
    rng: np.random.Generator, indices_by_lang: list[np.ndarray], text_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sample spans evenly across languages; return word indices and a sequence-start mask."""
    span_starts = rng.permutation(
        np.concatenate(
            [rng.choice(indices, _RUNS_PER_STEP) for indices in indices_by_lang]
        )
    )
    span_ends = np.minimum(
        span_starts + rng.geometric(1 / 12, len(span_starts)), text_ends[span_starts]
    )
    span_indices, word_indices = expand_ranges(span_starts, span_ends)
    sequence_ids = np.cumsum(rng.random(len(span_starts)) < 0.4)[span_indices]
    return word_indices, np.diff(sequence_ids, prepend=-1) != 0


def _compute_gradients(
    model: LanguageModel, words: Words, labels: np.ndarray, is_start: np.ndarray
) -> list[np.ndarray]:
    """Compute the gradients of the negative log-likelihood.

    These are the expected minus the observed counts of features and transitions.
    """
    unique_words, inverse = words.distinct()
    features = model.features(unique_words)
    scores = sum(bags.sums(model.weights) for bags in features)
    grad_scores, grad_transitions = forward_backward(
        scores.take(inverse, 1), model.transitions, is_start
    )
    grad_scores[labels, np.arange(len(labels))] -= 1
    np.subtract.at(
        grad_transitions, (labels[:-1][~is_start[1:]], labels[1:][~is_start[1:]]), 1
    )
    grad_per_word = np.stack([np.bincount(inverse, row) for row in grad_scores])
    return [
        sum(bags.scatter(grad_per_word, 1 << _HASH_BITS) for bags in features),
        grad_transitions,
    ]
