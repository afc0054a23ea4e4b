"""Linear-chain conditional random fields on padded batches of sequences."""

from __future__ import annotations

import numpy as np


def forward_backward(scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each place, and expected transitions summed over the batch.

    ``scores`` has a batch of sequences, their places and the labels' scores;
    ``transitions[i, j]`` is the score of label j after i. Probabilities past a
    sequence's length mean nothing.
    """
    size, places, labels = scores.shape
    local = np.exp(scores - scores.max(2, keepdims=True))
    move = np.exp(transitions - transitions.max()).astype(scores.dtype)
    forward, backward = np.empty_like(local), np.empty_like(local)
    forward[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    for t in range(1, places):
        step = (forward[:, t - 1] @ move) * local[:, t]
        forward[:, t] = step / step.sum(1, keepdims=True)
    state = np.full((size, labels), 1 / labels, scores.dtype)
    expected = np.zeros((labels, labels))
    for t in range(places - 1, -1, -1):
        backward[:, t] = state
        if t:
            ahead = local[:, t] * state
            inside = t < lengths
            pair = np.einsum("bi,ij,bj->b", forward[:, t - 1], move, ahead)
            weight = np.where(inside, 1 / pair, 0)
            expected += move * ((forward[:, t - 1] * weight[:, None]).T @ ahead)
            before = ahead @ move.T
            state = np.where(inside[:, None], before / before.sum(1, keepdims=True), state)
    both = forward * backward
    return both / both.sum(2, keepdims=True), expected
