"""A small neural network that predicts a masked token from its left and right context.

The context embeddings pass through one tanh layer. The output is a hierarchical softmax over token groups, then
subgroups, and finally the tokens of a subgroup. It is exactly normalized at a fraction of the cost of a flat
softmax (Goodman, 2001).
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np

from shoptrail.llm.kernels.arrays import (
    counts_to_bounds,
    find_run_bounds,
    run_indices,
    concat_ranges,
)

_SCORING_BATCH_SIZE = 16_384

# Limits on how much the hidden units (combined) and the bias can contribute to a logit. They prevent overflow and
# underflow in the exponentials.
_LOGIT_LIMIT, _BIAS_LIMIT = 60, 20


class Layers(NamedTuple):
    """Views into a flat weight vector. ``outputs`` has one row per group, subgroup and token, with the bias last."""

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    outputs: np.ndarray


class _Softmaxes(NamedTuple):
    """One level's exponentiated logits, with each example's normalizer (``totals``) and target index (``right``).

    Each entry in ``blocks`` is one softmax: its example slice, output slice, and ``odds`` view (a column per example).
    """

    odds: np.ndarray
    totals: np.ndarray
    right: np.ndarray
    blocks: list[tuple[slice, slice, np.ndarray]]


def windows(tokens: np.ndarray, bounds: np.ndarray, side: int, edge: int) -> np.ndarray:
    """Build one row per token: ``side`` tokens before, ``side`` after, then the token. Pad each text with ``edge``."""
    positions = np.arange(len(tokens)) + side * (run_indices(np.diff(bounds)) + 1)
    padded = np.full(len(tokens) + side * len(bounds), edge, tokens.dtype)
    padded[positions] = tokens
    shifted = [
        padded[i : len(padded) - 2 * side + i]
        for i in (*range(side), *range(side + 1, 2 * side + 1), side)
    ]
    return np.stack(shifted, axis=1).take(positions - side, axis=0)


def _fast_exp(values: np.ndarray, out: np.ndarray) -> None:
    """Approximate float32 exponentials to within 4% by writing their bits directly (Schraudolph, 1999). The error is
    far below the noise of a training step; scoring always uses the exact function.
    """
    np.multiply(values, np.float32(2**23 / np.log(2)), out=out)
    np.add(out, np.float32(126.95 * 2**23), out=out.view(np.int32), casting="unsafe")


def _view_as_complex(rows: np.ndarray) -> np.ndarray:
    """View even-length rows as complex numbers so that a scatter-add processes two values at a time."""
    return rows if rows.shape[1] % 2 else rows.view(np.result_type(rows, np.complex64))


class WindowNetwork:
    """The network architecture. Weights are passed separately as one flat vector.

    Token ids are ordered by descending frequency, and ``counts`` holds their positive frequencies. The id after the
    last token is the padding id for text boundaries. ``branches`` gives the branching factor at each level of the
    hierarchical softmax. Examples are rows returned by :func:`windows`.
    """

    def __init__(
        self,
        counts: np.ndarray,
        side: int,
        embedding_size: int,
        hidden_size: int,
        branches: Sequence[int],
    ):
        self.side = side
        self.edge = len(counts)
        self._counts = counts
        # Balancing groups by total sqrt(frequency) approximately minimizes the expected cost of a prediction.
        cumulative_mass = np.cumsum(np.sqrt(counts))
        leaf_groups = (
            np.ceil(cumulative_mass / cumulative_mass[-1] * prod(branches)) - 1
        )
        self.levels = [
            find_run_bounds(leaf_groups // prod(branches[depth:]))
            for depth in range(len(branches) + 1)
        ]
        self.levels.append(np.arange(len(counts) + 1))
        self._nodes = [run_indices(np.diff(bounds)) for bounds in self.levels]
        self._first_children = [
            np.searchsorted(children, parents)
            for parents, children in pairwise(self.levels)
        ]
        self._shapes = Layers(
            (len(counts) + 1, embedding_size),
            (2 * side * embedding_size, hidden_size),
            (hidden_size,),
            (sum(len(bounds) - 1 for bounds in self.levels[1:]), hidden_size + 1),
        )
        self._ends = np.cumsum([np.prod(shape) for shape in self._shapes])

    def layers(self, weights: np.ndarray) -> Layers:
        """Split a flat weight vector into per-layer views."""
        return Layers(
            *map(np.reshape, np.split(weights, self._ends[:-1]), self._shapes)
        )

    def initial_weights(self, seed: int) -> np.ndarray:
        """Initialize the weights so that the network predicts the unigram distribution before training."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(self._ends[-1], np.float32)
        layers = self.layers(weights)
        layers.embeddings[:] = rng.normal(0, 0.1, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, len(layers.hidden) ** -0.5, layers.hidden.shape
        )
        totals = [
            np.repeat(np.add.reduceat(self._counts, bounds[:-1]), np.diff(bounds))
            for bounds in self.levels
        ]
        level_totals = zip(self.levels[1:], pairwise(totals), strict=True)
        conditional_probs = [
            (child / parent)[bounds[:-1]] for bounds, (parent, child) in level_totals
        ]
        layers.outputs[:, -1] = np.log(np.concatenate(conditional_probs))
        return weights

    @staticmethod
    def _encode(
        layers: Layers, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the input embeddings, the hidden activations, and the activations with a bias column of ones."""
        inputs = layers.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = inputs @ layers.hidden
        hidden += layers.hidden_bias
        np.tanh(hidden, out=hidden)
        return (
            inputs,
            hidden,
            np.concatenate([hidden, np.ones_like(hidden[:, :1])], axis=1),
        )

    def _softmaxes(
        self,
        layers: Layers,
        states: np.ndarray,
        targets: np.ndarray,
        exp: Callable = np.exp,
    ) -> Iterator[_Softmaxes]:
        """Yield, for each level, the softmaxes on the paths to ``targets``, which must be sorted."""
        offset = 0
        for (parent, child), child_bounds in zip(
            pairwise(self._nodes), self._first_children, strict=True
        ):
            parents = parent.take(targets)
            runs = find_run_bounds(parents)
            sizes = np.diff(runs)
            lows = child_bounds[parents[runs[:-1]]]
            highs = child_bounds[parents[runs[:-1]] + 1]
            bounds = counts_to_bounds(sizes * (highs - lows))
            exps, totals = np.empty(bounds[-1], states.dtype), np.empty(
                len(targets), states.dtype
            )
            extents = np.stack(
                [
                    runs[:-1],
                    runs[1:],
                    offset + lows,
                    offset + highs,
                    bounds[:-1],
                    bounds[1:],
                ],
                axis=1,
            )
            blocks = [
                (
                    slice(row_start, row_end),
                    slice(low, high),
                    exps[start:end].reshape(high - low, -1),
                )
                for row_start, row_end, low, high, start, end in extents.tolist()
            ]
            for rows, outputs, block in blocks:
                layers.outputs[outputs].dot(states[rows].T, block)
            exp(exps, out=exps)
            for rows, _, block in blocks:
                np.add.reduce(block, out=totals[rows])
            target_idx = child.take(targets) * sizes.repeat(sizes) + concat_ranges(
                bounds[:-1] - lows * sizes, sizes
            )
            yield _Softmaxes(exps, totals, target_idx, blocks)
            offset += child_bounds[-1]

    def log_probabilities(
        self, weights: np.ndarray, examples: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each example's target token given its left and right context."""
        layers = self.layers(weights)
        result = np.zeros(len(examples))
        sort_order = np.argsort(examples[:, -1], kind="stable")
        for start in range(0, len(examples), _SCORING_BATCH_SIZE):
            rows = sort_order[start : start + _SCORING_BATCH_SIZE]
            batch = examples.take(rows, axis=0)
            levels = self._softmaxes(
                layers,
                self._encode(layers, batch[:, :-1])[-1],
                batch[:, -1].astype(np.int64),
            )
            result[rows] = np.log(
                prod(
                    exps.take(target).astype(float) / totals
                    for exps, totals, target, _ in levels
                )
            )
        return result

    def gradient(
        self, weights: np.ndarray, examples: np.ndarray, exp: Callable = np.exp
    ) -> np.ndarray:
        """Compute the gradient of the negative log-likelihood, summed over the examples."""
        examples = examples.take(np.argsort(examples[:, -1], kind="stable"), axis=0)
        contexts = examples[:, :-1].astype(np.int64)
        targets = examples[:, -1].astype(np.int64)
        layers, grads = self.layers(weights), self.layers(
            result := np.zeros_like(weights)
        )
        inputs, hidden, states = self._encode(layers, contexts)
        hidden_grad = np.zeros_like(hidden)
        level_grad = np.empty_like(hidden)
        output_weights = layers.outputs[:, :-1]
        for errors, totals, target_idx, blocks in self._softmaxes(
            layers, states, targets, exp
        ):
            errors[target_idx] -= totals
            scales = 1 / totals
            for rows, outputs, block in blocks:
                block *= scales[rows]
                block.dot(states[rows], grads.outputs[outputs])
                np.matmul(block.T, output_weights[outputs], out=level_grad[rows])
            hidden_grad += level_grad

        hidden_grad *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        grads.hidden[:], grads.hidden_bias[:] = (
            inputs.T @ hidden_grad,
            np.ones_like(hidden[:, 0]) @ hidden_grad,
        )
        input_grad = _view_as_complex(
            (hidden_grad @ layers.hidden.T).reshape(-1, layers.embeddings.shape[1])
        )
        flat_idx = np.arange(len(layers.embeddings) * input_grad.shape[1]).reshape(
            len(layers.embeddings), -1
        )
        np.add.at(
            _view_as_complex(grads.embeddings).reshape(-1),
            flat_idx.take(contexts, axis=0).ravel(),
            input_grad.ravel(),
        )
        return result

    def trained(
        self,
        weights: np.ndarray,
        examples: np.ndarray,
        num_steps: int,
        learning_rate: float,
    ) -> np.ndarray:
        """Return new weights after one Adagrad epoch over the unshuffled examples, in up to ``num_steps`` batches."""
        weights, sum_squared_grads, scratch = (
            weights.copy(),
            np.ones_like(weights),
            np.empty_like(weights),
        )
        outputs, (hidden_size,) = self.layers(weights).outputs, self._shapes.hidden_bias
        clip_max = np.tile(
            np.float32([_LOGIT_LIMIT / hidden_size] * hidden_size + [_BIAS_LIMIT]),
            (len(outputs), 1),
        )
        clip_min = -clip_max
        for batch in np.array_split(examples, min(num_steps, len(examples))):
            grad = self.gradient(weights, batch, _fast_exp)
            sum_squared_grads += np.square(grad, out=scratch)
            grad *= learning_rate
            weights -= np.divide(
                grad, np.sqrt(sum_squared_grads, out=scratch), out=grad
            )
            np.maximum(
                np.minimum(outputs, clip_max, out=outputs), clip_min, out=outputs
            )
        return weights
