"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017).

A word vector averages two vectors: the embedding of the word's hash, and the mean embedding of its
hashed character n-grams. A document vector is the mean of its word vectors, and a softmax layer
maps it to the probabilities of labels 0 and 1.

Text is split on whitespace, preserving case and punctuation as strong quality signals. A word that
repeats the previous one maps to a dedicated bucket, since mean pooling can't capture repetition.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col

from shoptrail.llm.fitting import sample_per_label, sample_texts, softmax
from shoptrail.llm.words import (
    NON_WHITESPACE,
    Bags,
    hash_to_bucket,
    character_ngrams,
    split_words,
    sum_segments,
)
from shoptrail.llm.workers import slice_batches, to_python_strings, distribute_package
from shoptrail.sources.scratch import materialize, short_lived

THRESHOLD = 0.7

_HASH_BITS = 17
_REPEAT_BUCKET = 1 << _HASH_BITS
_NGRAM_LENGTHS = (1, 3)
_LEARNING_RATE = 0.5


@dataclass
class QualityModel:
    """Per-bucket ``embeddings``, softmax layer parameters, and the number of training examples."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    examples: int

    def scores(self, texts: list[str]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        # Averaging is linear, so the output layer can be applied to the embeddings beforehand.
        logits = _Subwords(texts).means(self.output @ self.embeddings.T)
        return softmax(logits + self.bias[:, None])[1]


class _Subwords:
    """Word and n-gram hash buckets for a batch of texts, computed once per distinct word."""

    def __init__(self, texts: list[str]):
        words = split_words(texts, NON_WHITESPACE, fold_case=False)
        distinct_words, word_ids = words.distinct()
        is_repeat = (
            np.diff(word_ids, prepend=-1) | np.diff(words.owners(), prepend=-1)
        ) == 0
        self.bounds = words.bounds()
        self.kinds = np.where(is_repeat, len(distinct_words.hashes), word_ids)
        self.whole = hash_to_bucket(distinct_words.hashes, _HASH_BITS)
        self.ngrams: Bags = character_ngrams(
            distinct_words, *_NGRAM_LENGTHS, _HASH_BITS
        )
        ngram_counts = sum_segments(np.sign(self.ngrams.buckets), self.ngrams.bounds)
        self.ngram_weight = 0.5 / np.maximum(ngram_counts, 1)

    def means(self, table: np.ndarray) -> np.ndarray:
        """Return the weighted mean of the columns of ``table``, with one output column per text."""
        per_word = 0.5 * table.take(
            self.whole, 1
        ) + self.ngram_weight * self.ngrams.sums(table)
        per_word = np.column_stack([per_word, table[:, _REPEAT_BUCKET]])
        sums = np.stack(
            [sum_segments(row.take(self.kinds), self.bounds) for row in per_word]
        )
        return sums / np.maximum(np.diff(self.bounds), 1)

    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets and their pooling weights. Assumes a single text."""
        word_freqs = np.bincount(self.kinds, minlength=len(self.whole) + 1) / max(
            len(self.kinds), 1
        )
        ngram_weights = (word_freqs[:-1] * self.ngram_weight).repeat(
            np.diff(self.ngrams.bounds)
        )
        all_buckets = np.concatenate(
            [self.whole, self.ngrams.buckets, [_REPEAT_BUCKET]]
        )
        buckets, inverse = np.unique(all_buckets, return_inverse=True)
        weights = np.bincount(
            inverse,
            np.concatenate([word_freqs[:-1] / 2, ngram_weights, word_freqs[-1:]]),
        )
        is_used = (buckets > 0) & (weights > 0)
        return buckets[is_used].astype(np.int32), weights[is_used].astype(np.float32)


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 3000,
    max_chars: int = 6_000_000,
    embedding_dim: int = 8,
    steps: int = 12_000,
) -> QualityModel:
    """Fit a model to ``labels``, which maps ``doc_id`` to a ``quality`` of 0 or 1.

    Runs ``steps`` steps of stochastic gradient descent on a sample of at most ``max_rows`` full
    texts and ``max_chars`` total characters, with half of each limit per label. Other ``quality``
    values and texts with no words are ignored.
    """
    valid_labels = labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS label"
    )
    sampled_labels, label_counts = sample_per_label(valid_labels, "doc_id", max_rows)
    with short_lived(documents.sparkSession):
        broadcast_labels = broadcast(materialize(sampled_labels.drop("lot")))
        labelled_docs = documents.select("doc_id", "text").join(
            broadcast_labels, "doc_id"
        )
        sample = sample_texts(labelled_docs, max_rows, max_chars)
    bags = (_Subwords([text]).weights() for text in sample.texts)
    examples = [(*bag, label) for bag, label in zip(bags, sample.labels) if len(bag[0])]
    embeddings, output_weights = _fit_sgd(examples, embedding_dim, steps)
    # The minority class is overrepresented in the sample, so take the class priors from all labels.
    bias = _smoothed_log_probs([label_counts.get(label, 0) for label in (0, 1)])
    return QualityModel(embeddings, output_weights, bias, len(examples))


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1 for its full text.

    A text that is null or has no words gets the prior probability of label 1. A model trained
    without labels scores every text 0.5.
    """
    return documents.select(
        "doc_id", _score_column(documents.sparkSession, model).alias("score")
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that :func:`score` at least ``threshold``, or all if the model is untrained."""
    if not model.examples:
        return documents
    return documents.filter(_score_column(documents.sparkSession, model) >= threshold)


def _score_column(spark: SparkSession, model: QualityModel) -> Column:
    distribute_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        scores = [
            broadcast_model.value.scores(to_python_strings(batch["text"]))
            for batch in batches
        ]
        return pa.array(np.concatenate([[], *scores]))

    return quality_score(col("text").cast("string"))


def _smoothed_log_probs(counts: list[int]) -> np.ndarray:
    return np.log((np.array(counts) + 1) / (sum(counts) + 2)).astype(np.float32)


def _fit_sgd(
    examples: list[tuple], embedding_dim: int, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and output weights by per-example SGD with linear learning rate decay."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((_REPEAT_BUCKET + 1, embedding_dim), np.float32)
    output_weights = rng.normal(0, embedding_dim**-0.5, (2, embedding_dim)).astype(
        np.float32
    )
    bias = _smoothed_log_probs(
        [sum(example[2] == label for example in examples) for label in (0, 1)]
    )
    example_order = rng.permutation(steps) % len(examples) if examples else []
    for step, example_index in enumerate(example_order):
        buckets, weights, label = examples[example_index]
        vectors = embeddings.take(buckets, 0)
        doc_vector = weights @ vectors
        gradient = softmax(output_weights @ doc_vector + bias)
        gradient[label] -= 1
        gradient *= _LEARNING_RATE * (1 - step / steps)
        # Divide by the weights' squared norm so the document vector update is length-independent.
        embeddings[buckets] = vectors - np.outer(
            weights / (weights @ weights), gradient @ output_weights
        )
        output_weights -= np.outer(gradient, doc_vector) / (1 + doc_vector @ doc_vector)
    return embeddings, output_weights
