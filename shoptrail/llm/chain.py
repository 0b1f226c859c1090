"""Forward-backward for a linear-chain conditional random field (Lafferty et al., 2001).

Sequences are concatenated into one chain, with a boolean mask marking the start of each. Arrays
have one row per label and one column per position.
"""

from math import isqrt
from typing import NamedTuple

import numpy as np

from shoptrail.llm.fitting import softmax

# Relative tolerance within which two messages are considered equal up to rounding error.
_ROUNDING_TOLERANCE = 1e-5


class Posterior(NamedTuple):
    """Marginal label probabilities per position, and expected label transition counts."""

    labels: np.ndarray
    moves: np.ndarray


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> Posterior:
    """Compute the posterior from log-space emission ``scores`` and ``transitions[from, to]``."""
    emissions = softmax(scores).astype(np.float32)
    trans = np.exp(transitions - transitions.max()).astype(np.float32)
    alpha = _compute_forward_messages(emissions, trans.T, is_start) * emissions
    beta = _compute_forward_messages(
        emissions[:, ::-1], trans, np.roll(is_start, -1)[::-1]
    )[:, ::-1]
    marginals = alpha * beta
    left = alpha[:, :-1]
    right = (beta * emissions)[:, 1:]
    weight = ~is_start[1:] / ((trans.T @ left) * right).sum(0)
    return Posterior(marginals / marginals.sum(0), trans * ((left * weight) @ right.T))


def _compute_forward_messages(
    emissions: np.ndarray, trans: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position from earlier positions in its sequence.

    The chain is vectorized across chunks, so one long text is as fast as many short ones. Each
    chunk starts from the preceding chunk's final state in the previous iteration. At convergence,
    which usually takes two iterations, the messages match those of a single sequential pass.
    """
    n_labels, n_positions = emissions.shape
    length = max(32, isqrt(n_positions) // 4)
    n_chunks = n_positions // length + 1
    padding = n_chunks * length - n_positions
    chunks = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1)
    chunks = np.ascontiguousarray(
        chunks.reshape(n_labels, n_chunks, length).transpose(2, 0, 1)
    )
    reset_mask = (
        np.pad(is_start, (0, padding), constant_values=True).reshape(n_chunks, length).T
    )
    messages = np.empty_like(chunks)
    init_state = np.full((n_labels, n_chunks), 1 / n_labels, np.float32)
    for _ in range(n_chunks):
        state = init_state
        for step in range(length):
            messages[step] = np.where(reset_mask[step], 1, trans @ state)
            state = messages[step] * chunks[step]
            state /= state.sum(0)
        prev_init_state = init_state
        init_state = np.roll(state, 1, axis=1)
        if np.allclose(
            prev_init_state, init_state, rtol=_ROUNDING_TOLERANCE, atol=1e-12
        ):
            break
    return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_positions]
