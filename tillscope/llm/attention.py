"""A single-layer causal self-attention network over token ids ordered by descending frequency.

Each position attends to itself and to earlier positions in its window, with a learned relative
position bias. The attention output is added to the input embedding, and a hierarchical softmax
predicts the next token: first its class, then the token within the class (Goodman, "Classes for
Fast Maximum Entropy Training", 2001). Probabilities sum to one at a fraction of a full softmax's cost.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Logits are base 2, and their biases include a constant offset that cancels in softmax; see `_odds`.
LARGEST_LOGIT = 40
OFFSET = 512 + 127


@dataclass(frozen=True)
class Architecture:
    """Model dimensions: embedding size `width`, window length `context` and window `stride`.

    Only the last `stride` positions are scored. The rest are context, scored in an earlier window.
    """

    width: int = 8
    context: int = 24
    stride: int = 16

    def __post_init__(self) -> None:
        if self.width < 2 or not 1 <= self.stride <= self.context:
            raise ValueError(
                "need two features at least, and a stride within the context"
            )


class _ParameterViews(NamedTuple):
    """Views into a single matrix that holds all weights, or all their gradients."""

    embeddings: np.ndarray
    members: np.ndarray
    classes: np.ndarray
    query: np.ndarray
    value: np.ndarray
    distances: np.ndarray


def _odds(logits: np.ndarray, mask: np.ndarray | bool = True) -> np.ndarray:
    """Approximate exp2 of each logit, linear between integer powers; 0 where `mask` is false.

    The mantissa of `OFFSET` + x encodes the result's exponent and fraction (Schraudolph, 1999), so
    one in-place shift is enough. Results are later normalized, so probabilities still sum to one.
    """
    bits = logits.clip(OFFSET - LARGEST_LOGIT, OFFSET + LARGEST_LOGIT, out=logits).view(
        np.uint32
    )
    bits *= np.uint32(2**9) * mask
    return logits


def _softmax(
    weights: np.ndarray,
    hidden: np.ndarray,
    targets: np.ndarray,
    grads: tuple[np.ndarray, np.ndarray] | None,
) -> np.ndarray:
    """Return the target probability for each column of `hidden`. `targets` index rows of `weights`.

    Gradients with respect to `weights` and `hidden` are accumulated into `grads`, if given.
    """
    offset_weights = weights.copy()
    offset_weights[:, -1] += OFFSET
    exp_logits = _odds(offset_weights @ hidden)
    flat_indices = targets * len(targets) + np.arange(len(targets))
    target_exp = exp_logits.take(flat_indices)
    sum_exp = np.ones(len(exp_logits), exp_logits.dtype) @ exp_logits
    if grads:
        exp_logits.ravel()[flat_indices] = target_exp - sum_exp
        grads[0][:] += exp_logits @ (hidden / sum_exp).T
        grads[1][:] += weights.T @ exp_logits / sum_exp
    return target_exp / sum_exp


class _Attention:
    """Computes the `hidden` state at each scored position of a batch. Its last feature is a bias."""

    def __init__(
        self, parts: _ParameterViews, windows: np.ndarray, stride: int
    ) -> None:
        context = windows.shape[1]
        width = parts.query.shape[1]
        self._parts, self._windows = parts, windows
        self._distances = np.arange(context - stride, context)[:, None] - np.arange(
            context
        )
        self._seen = parts.embeddings.take(windows, axis=0)
        self._own = self._seen[:, context - stride :].reshape(-1, width)
        self._queries = (self._own @ parts.query).reshape(-1, stride, width)
        logits = self._queries @ self._seen.mT
        logits += parts.distances.take(self._distances) + OFFSET
        self._shares = _odds(logits, self._distances >= 0)
        self._scale = 1 / (
            self._shares.reshape(-1, context) @ np.ones((context, 1), logits.dtype)
        )
        self._gathered = (self._shares @ self._seen).reshape(-1, width) * self._scale
        self.hidden = self._gathered @ parts.value
        self.hidden += self._own
        self.hidden[:, -1] = 1

    def backward(self, grads: _ParameterViews, grad_hidden: np.ndarray) -> None:
        params, (_, stride, width) = self._parts, self._queries.shape
        grad_hidden[:, -1] = 0
        grads.value[:] += self._gathered.T @ grad_hidden
        grad_attn_output = (grad_hidden @ params.value.T) * self._scale
        expected_grad = np.einsum("ij,ij->i", grad_attn_output, self._gathered).reshape(
            -1, stride, 1
        )
        grad_attn_output = grad_attn_output.reshape(-1, stride, width)
        grad_logits = math.log(2) * grad_attn_output @ self._seen.mT
        grad_logits -= math.log(2) * expected_grad
        grad_logits *= self._shares
        np.add.at(grads.distances.ravel(), self._distances, grad_logits.sum(axis=0))

        grad_queries = (grad_logits @ self._seen).reshape(-1, width)
        grads.query[:] += self._own.T @ grad_queries
        grad_hidden += grad_queries @ params.query.T
        grad_inputs = grad_logits.mT @ self._queries
        grad_inputs += self._shares.mT @ grad_attn_output
        grad_inputs[:, -stride:] += grad_hidden.reshape(-1, stride, width)
        flat_indices = (
            np.arange(params.embeddings.size)
            .reshape(-1, width)
            .take(self._windows, axis=0)
        )
        grad_embeddings = np.bincount(
            flat_indices.ravel(), grad_inputs.ravel(), params.embeddings.size
        )
        grads.embeddings[:] += grad_embeddings.reshape(-1, width)


@dataclass
class AttentionNetwork:
    """Model with one `weights` matrix. Class `c` covers tokens `class_bounds[c]:class_bounds[c + 1]`."""

    shape: Architecture
    class_bounds: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, shape: Architecture, seed: int
    ) -> AttentionNetwork:
        """Initialize a network near the unigram distribution of `counts`, sorted in descending order."""
        unigram_probs = counts / counts.sum()
        # Classes with equal sums of sqrt(probability) minimize and balance the cost of both softmax levels.
        cumulative_sqrt = np.cumsum(np.sqrt(unigram_probs))
        bounds = np.unique(
            [
                0,
                *cumulative_sqrt.searchsorted(np.arange(1, cumulative_sqrt[-1])),
                len(unigram_probs),
            ]
        )
        class_probs = np.add.reduceat(unigram_probs, bounds[:-1])
        num_rows = (
            2 * len(unigram_probs)
            + len(class_probs)
            + 2 * shape.width
            + -(-shape.context // shape.width)
        )
        weights = np.random.default_rng(seed).normal(0, 0.1, (num_rows, shape.width))
        network = cls(shape, bounds, weights.astype(np.float32))
        params = network._parts(network.weights)
        params.classes[:, -1] = np.log2(class_probs)
        params.members[:, -1] = np.log2(
            unigram_probs / np.repeat(class_probs, np.diff(bounds))
        )
        params.distances.flat = -np.abs(np.arange(params.distances.size) - 1) ** 0.5 * 3
        return network

    def _parts(self, matrix: np.ndarray) -> _ParameterViews:
        vocab_size = self.class_bounds[-1]
        width = self.shape.width
        sizes = vocab_size, vocab_size, len(self.class_bounds) - 1, width, width
        return _ParameterViews(*np.split(matrix, np.cumsum(sizes)))

    def run(
        self,
        windows: np.ndarray,
        wanted: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the probabilities of each window's last `stride` tokens; 1 where `wanted` is false.

        Each window has `context + 1` tokens. If a `gradient` matrix is given, the gradient of the
        cross-entropy loss (in bits) is accumulated into it.
        """
        params = self._parts(self.weights)
        stride = self.shape.stride
        grads = None if gradient is None else self._parts(gradient)
        attention = _Attention(params, windows[:, :-1], stride)
        positions = np.flatnonzero(wanted)
        targets = windows[:, -stride:].take(positions)
        order = np.argsort(targets, kind="stable")
        positions = positions[order]
        targets = targets[order].astype(np.intp)
        hidden = attention.hidden.take(positions, axis=0).T.copy()
        bounds = self.class_bounds.tolist()
        class_offsets = targets.searchsorted(bounds).tolist()
        # The extra column is a placeholder for masked positions.
        grad_hidden = grads and np.zeros(
            (len(hidden), len(positions) + 1), hidden.dtype
        )

        target_classes = np.repeat(
            np.arange(len(class_offsets) - 1), np.diff(class_offsets)
        )
        grad_buffers = grads and (grads.classes, grad_hidden[:, :-1])
        probabilities = np.append(
            _softmax(params.classes, hidden, target_classes, grad_buffers), 1.0
        )
        for (low, high), (start, end) in zip(
            pairwise(bounds), pairwise(class_offsets), strict=True
        ):
            if start < end and high - low > 1:
                grad_buffers = grads and (
                    grads.members[low:high],
                    grad_hidden[:, start:end],
                )
                token_weights = params.members[low:high]
                local_targets = targets[start:end] - low
                probabilities[start:end] *= _softmax(
                    token_weights, hidden[:, start:end], local_targets, grad_buffers
                )

        restore_indices = np.full(wanted.size, len(positions))
        restore_indices[positions] = np.arange(len(positions))
        if grads:
            attention.backward(grads, grad_hidden.T.take(restore_indices, axis=0))
        return probabilities.take(restore_indices).reshape(wanted.shape)
