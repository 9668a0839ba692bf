"""A NumPy neural network that predicts a masked token from its left and right context.

The context embeddings are concatenated and passed through one hidden layer. The output is an exact
two-level hierarchical softmax (token class, then class member), so its cost grows with the square
root of the vocabulary size (Goodman, "Classes for fast maximum entropy training", ICASSP 2001).
"""

from itertools import pairwise
from math import isqrt, prod
from typing import NamedTuple

import numpy as np

from airshed.llm import words

BATCH_TOKENS = 4096


class NetworkShape(NamedTuple):
    """The number of context tokens per side, the embedding size and the hidden layer size."""

    reach: int = 2
    embedding: int = 12
    hidden: int = 24


class WindowNetwork:
    """A network over token ids 0 to `len(counts) - 1`, expected in descending frequency order.

    The softmax biases are fixed by `counts`, so an untrained network approximates the unigram
    model. All trainable parameters are stored in the flat array `weights`.
    """

    def __init__(self, counts: np.ndarray, shape: NetworkShape, seed: int = 0):
        self.shape, self._edge_id = shape, len(counts)
        self._classes = n_classes = isqrt(len(counts) - 1) + 1
        # Token t is member t // n_classes of class t % n_classes.
        grid = np.pad(counts + 0.5, (0, n_classes**2 - len(counts))).reshape(
            n_classes, n_classes
        )
        with np.errstate(divide="ignore"):
            self._member_bias = np.log(grid / grid.sum(axis=0)).T.astype(
                np.float32, order="C"
            )
        self._class_bias = np.log(grid.sum(axis=0) / grid.sum()).astype(np.float32)
        self._layout = [
            (len(counts) + 1, shape.embedding),
            (2 * shape.reach * shape.embedding, shape.hidden),
            (shape.hidden, n_classes),
            (n_classes, shape.hidden, n_classes),
        ]
        rng = np.random.default_rng(seed)
        scales = (0.3, self._layout[1][0] ** -0.5, 0.01, 0.01)
        initial_weights = [
            rng.normal(0, scale, prod(dims))
            for dims, scale in zip(self._layout, scales)
        ]
        self.weights = np.concatenate(initial_weights).astype(np.float32)

    def windows(self, token_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each token's context window, excluding the token and padded at text boundaries."""
        radius = self.shape.reach
        positions = np.arange(len(token_ids)) + radius * (
            words.group_indices(bounds) + 1
        )
        padded = np.full(len(token_ids) + radius * len(bounds), self._edge_id, np.int32)
        padded[positions] = token_ids
        return np.column_stack(
            [
                padded[positions + offset]
                for offset in range(-radius, radius + 1)
                if offset
            ]
        )

    def log_probabilities(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log probability of each target given its context window."""
        log_probs = np.zeros(len(targets))
        for start in range(0, len(targets), BATCH_TOKENS):
            batch = slice(start, start + BATCH_TOKENS)
            log_probs[batch] = self._evaluate(windows[batch], targets[batch], None)
        return log_probs

    def gradient(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood with respect to `weights`."""
        gradient = np.zeros_like(self.weights)
        self._evaluate(windows, targets, gradient)
        gradient /= len(targets)
        return gradient

    def limit_weights(self) -> None:
        """Clip output weights so each logit stays within 60 of its bias and exp cannot overflow."""
        bound = 60 / self.shape.hidden
        for layer in self._layers(self.weights)[2:]:
            np.clip(layer, -bound, bound, out=layer)

    def _layers(self, flat: np.ndarray) -> list[np.ndarray]:
        parts = np.split(flat, np.cumsum([prod(dims) for dims in self._layout]))
        return [part.reshape(dims) for part, dims in zip(parts, self._layout)]

    def _evaluate(
        self, windows: np.ndarray, targets: np.ndarray, gradient: np.ndarray | None
    ) -> np.ndarray:
        """Run the forward pass, and backpropagate into `gradient` if it is given."""
        embeddings, w_hidden, w_class, w_member = self._layers(self.weights)
        order = np.argsort((targets % self._classes).astype(np.uint16), kind="stable")
        windows, (member_ids, class_ids) = windows[order], np.divmod(
            targets[order], self._classes
        )
        class_bounds = np.searchsorted(class_ids, np.arange(self._classes + 1)).tolist()
        class_slices = [
            (class_id, slice(*bounds))
            for class_id, bounds in enumerate(pairwise(class_bounds))
        ]

        inputs = embeddings.take(windows, axis=0).reshape(len(targets), -1)
        hidden = np.tanh(inputs @ w_hidden)
        class_logits = hidden @ w_class
        class_logits += self._class_bias
        member_logits = self._member_bias.take(class_ids, axis=0)
        for class_id, rows in class_slices:
            member_logits[rows] += hidden[rows] @ w_member[class_id]
        log_probs = np.empty(len(targets))
        compute_grad = gradient is not None
        log_probs[order] = _target_log_softmax(class_logits, class_ids, compute_grad)
        log_probs[order] += _target_log_softmax(member_logits, member_ids, compute_grad)
        if not compute_grad:
            return log_probs

        grad_embeddings, grad_w_hidden, grad_w_class, grad_w_member = self._layers(
            gradient
        )
        np.matmul(hidden.T, class_logits, out=grad_w_class)
        grad_hidden = class_logits @ w_class.T
        for class_id, rows in class_slices:
            np.matmul(hidden[rows].T, member_logits[rows], out=grad_w_member[class_id])
            grad_hidden[rows] += member_logits[rows] @ w_member[class_id].T
        grad_hidden *= 1 - hidden * hidden
        np.matmul(inputs.T, grad_hidden, out=grad_w_hidden)
        grad_inputs = (w_hidden @ grad_hidden.T).reshape(
            windows.shape[1], self.shape.embedding, -1
        )
        context_ids = windows.T.ravel().astype(np.int64)
        for dimension, column in enumerate(grad_embeddings.T):
            column[:] = np.bincount(
                context_ids, grad_inputs[:, dimension].ravel(), len(column)
            )
        return log_probs


class Trainer:
    """Trains a network in place with AdaGrad on shuffled mini-batches."""

    def __init__(self, network: WindowNetwork, learning_rate: float, seed: int):
        self._network = network
        self._rate = learning_rate
        self._random = np.random.default_rng(seed)
        self._squares = np.full_like(network.weights, 1e-7)

    def learn(self, token_ids: np.ndarray, bounds: np.ndarray) -> None:
        """Train for one epoch on the given texts."""
        windows = self._network.windows(token_ids, bounds)
        order = self._random.permutation(len(token_ids))
        for start in range(0, len(token_ids), BATCH_TOKENS):
            batch = order[start : start + BATCH_TOKENS]
            step = self._network.gradient(windows.take(batch, axis=0), token_ids[batch])
            step *= len(batch) / BATCH_TOKENS
            self._squares += step * step
            step *= self._rate / np.sqrt(self._squares)
            self._network.weights -= step
            self._network.limit_weights()


def _target_log_softmax(
    logits: np.ndarray, targets: np.ndarray, compute_grad: bool
) -> np.ndarray:
    """Return the log softmax of each row's target.

    Overwrites `logits`. If `compute_grad` is set, they are replaced by their loss gradient.
    """
    exp_logits = np.exp(logits, out=logits)
    rows = np.arange(len(targets))
    sum_exp = exp_logits @ np.ones(exp_logits.shape[1], exp_logits.dtype)
    log_probs = np.log(exp_logits[rows, targets]) - np.log(sum_exp)
    if compute_grad:
        exp_logits *= (1 / sum_exp)[:, None]
        exp_logits[rows, targets] -= 1
    return log_probs
