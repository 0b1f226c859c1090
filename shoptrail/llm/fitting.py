"""Shared training utilities for the small models: bounded stratified sampling and an optimiser."""

from collections.abc import Hashable, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    expr,
    length,
    lit,
    pmod,
    row_number,
    xxhash64,
)

_HASH_BUCKETS = 1 << 48


class Sample(NamedTuple):
    """Sampled texts and their labels, plus per-label row counts for the full table."""

    texts: list[str]
    labels: list[Hashable]
    totals: dict[Hashable, int]


def sample_per_label(df: DataFrame, key: str, max_rows: int) -> tuple[DataFrame, dict]:
    """Sample at most ``max_rows`` distinct values of ``key``, with an equal quota per label.

    Also returns the row count per ``label``. Sampling uses the hash of ``key`` (column ``lot``), so
    duplicates count once and the result is independent of partitioning. Only the few rows with a
    low hash value are shuffled. Rows with a null label are excluded.
    """
    df = df.select("label", key).filter("label IS NOT NULL")
    totals = dict(df.groupBy("label").count().take(max_rows + 1))
    if len(totals) > max_rows:
        raise ValueError(f"a sample of {max_rows} rows can't hold one of each label")
    scaled_hash = pmod(xxhash64(key), lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    if not totals:
        return df.withColumn("lot", scaled_hash).limit(0), totals
    quota = max_rows // len(totals)
    fractions = ((label, (2 * quota + 16) / total) for label, total in totals.items())
    fraction = create_map(*map(lit, chain.from_iterable(fractions)))[col("label")]
    row_num = row_number().over(Window.partitionBy("label").orderBy("lot", key))
    sampled = df.withColumn("lot", scaled_hash).filter(col("lot") < fraction).distinct()
    return (
        sampled.withColumn("place", row_num).filter(f"place <= {quota}").drop("place"),
        totals,
    )


def sample_texts(df: DataFrame, max_rows: int, max_chars: int) -> Sample:
    """Collect at most ``max_rows`` untruncated texts totalling at most ``max_chars`` characters.

    Both limits are split equally across labels. Texts that would use a large part of their label's
    character budget are considered last and included only if they still fit.
    """
    texts = df.withColumn("text", expr("nvl(text, '')"))
    sampled, totals = sample_per_label(texts, "text", max_rows)
    budget = max_chars // max(len(totals), 1)
    window_spec = Window.partitionBy("label").orderBy(
        length("text") > budget / 16, "lot", "text"
    )
    cumulative = sampled.withColumn("used", F.sum(length("text")).over(window_spec))
    rows = sorted(
        cumulative.filter(f"used <= {budget}").select("lot", "text", "label").collect()
    )
    return Sample([row.text for row in rows], [row.label for row in rows], totals)


class Adam:
    """Adam optimiser that updates parameters in place (Kingma and Ba, 2015).

    The learning rate decays linearly from ``rate`` to zero over ``steps`` updates.
    """

    def __init__(
        self, params: Sequence[np.ndarray], rate: float, steps: int, floor: float = 1e-8
    ):
        self.arrays = params
        self.rate = rate
        self.steps = steps
        self.floor = floor
        self.taken = 0
        self.means = [np.zeros_like(param) for param in params]
        self.squares = [np.zeros_like(param) for param in params]

    def descend(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one update. Gradients well below ``floor`` (epsilon) barely change the weights."""
        rate = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        rate *= (1 - 0.99**self.taken) ** 0.5 / (1 - 0.9**self.taken)
        for param, mean, mean_sq, gradient in zip(
            self.arrays, self.means, self.squares, gradients
        ):
            gradient = gradient.astype(param.dtype, copy=False)
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient * gradient - mean_sq)
            param -= rate * mean / (np.sqrt(mean_sq) + self.floor)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each column of scores to probabilities."""
    weights = np.exp(scores - scores.max(0))
    return weights / weights.sum(0)
