"""A small neural network that predicts a masked token from its left and right context.

The context embeddings are concatenated and passed through one ReLU layer. The output layer is a
hierarchical softmax that selects a token class, a subclass and then the token. This gives an
exactly normalized distribution at about the cube root of the cost of a flat softmax.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np

from kinemill.llm.texts import segment_ids

_TINY = np.finfo(np.float32).tiny
# Batches are processed in tiles of this many tokens so that they fit in the CPU cache.
_TILE_SIZE = 2**12
# Matrices with this few rows are multiplied directly, without being packed into panels first.
_BLOCK, _SOFTMAX_BLOCK = 2**7, 2**10
# Logits below this magnitude can be exponentiated safely without subtracting the maximum.
_MAX_SAFE_LOGIT = 60


class Weights(NamedTuple):
    """The network parameters, or their gradients."""

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    # One row per class, then per subclass, then per token.
    output: np.ndarray
    output_bias: np.ndarray


class _SoftmaxLevel(NamedTuple):
    """One level's flattened exp(logits), with each target's true-choice index and normalizer.

    Each block holds a slice of targets, the output rows of their softmax, and a (row, target) view
    of `odds`. A softmax with a single choice has no block.
    """

    odds: np.ndarray
    truth: np.ndarray
    totals: np.ndarray
    blocks: list[tuple[slice, slice, np.ndarray]]


class WindowNetwork:
    """A masked-token model: weights, plus the nodes' token id bounds at each output tree level."""

    def __init__(self, weights: Weights, levels: list[np.ndarray]) -> None:
        self.weights = weights
        self.levels = levels
        self._last_softmax = segment_ids(levels[-2]).astype(np.uint16)
        # Per level: the softmax of each token id, the softmaxes' row offsets in the output weights,
        # and the choice that leads to each token id.
        self._softmaxes = []
        parents = levels[0][[0, -1]]
        first_row = 0
        for bounds in levels:
            children = np.searchsorted(bounds, parents)
            choices = segment_ids(bounds) - children[segment_ids(parents)]
            self._softmaxes.append(
                (segment_ids(parents), first_row + children, choices)
            )
            parents = bounds
            first_row = first_row + len(bounds) - 1

    @classmethod
    def from_counts(
        cls,
        counts: np.ndarray,
        context_size: int,
        embed_dim: int,
        hidden_dim: int,
        seed: int,
    ) -> "WindowNetwork":
        """Initialize a network to predict unigram frequencies from roughly descending `counts`.

        The id after the last token's is the padding id, used for positions outside the text.
        """
        counts = counts + 1.0
        # Balancing nodes by square-root frequency minimizes the mean number of choices per token.
        mass = np.cumsum(np.sqrt(counts / counts.sum()))
        fan_out = round(mass[-1] ** (2 / 3))
        splits = np.searchsorted(mass, np.arange(fan_out**2) * mass[-1] / fan_out**2)
        level_starts = splits[::fan_out], splits, np.arange(len(counts))
        levels = [np.union1d(starts, [1, len(counts)]) for starts in level_starts]
        totals = np.concatenate(
            [np.add.reduceat(counts, bounds[:-1]) for bounds in levels]
        )
        rng = np.random.default_rng(seed)
        arrays = (
            rng.normal(0, 0.3, (len(counts) + 1, embed_dim)),
            rng.normal(
                0,
                (context_size * embed_dim) ** -0.5,
                (hidden_dim, context_size * embed_dim),
            ),
            np.full(hidden_dim, 0.1),
            np.zeros((len(totals), hidden_dim)),
            np.log(totals),
        )
        return cls(Weights(*(array.astype(np.float32) for array in arrays)), levels)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target, given its row of `contexts`."""
        probs = np.empty(len(targets))
        for tile in self._tiles(targets):
            _, hidden = self._forward(contexts.take(tile, axis=0))
            path_probs = np.ones(len(tile))
            with _small_ufunc_buffers():
                for exp_logits, target_idx, totals, _ in self._choices(
                    hidden, targets.take(tile)
                ):
                    path_probs *= exp_logits.take(target_idx) / totals
            probs[tile] = path_probs
        return np.log(np.maximum(probs, _TINY))

    def gradients(self, contexts: np.ndarray, targets: np.ndarray) -> Weights:
        """Compute the gradients of the mean negative log-likelihood."""
        grads = Weights(*map(np.zeros_like, self.weights))
        with _small_ufunc_buffers():
            for tile in self._tiles(targets):
                self._add_gradients(
                    grads, contexts.take(tile, axis=0), targets.take(tile)
                )
        for grad in grads:
            grad *= 1 / len(targets)
        return grads

    def _add_gradients(
        self, grads: Weights, contexts: np.ndarray, targets: np.ndarray
    ) -> None:
        inputs, hidden = self._forward(contexts)
        d_hidden = np.zeros_like(hidden)
        ones = np.ones(len(targets), hidden.dtype)
        for exp_logits, target_idx, totals, blocks in self._choices(hidden, targets):
            exp_logits[target_idx] -= totals
            inv_totals = np.reciprocal(totals)
            for columns, rows, errors in blocks:
                grads.output_bias[rows] += errors.dot(inv_totals[columns])
                errors *= inv_totals[columns]
                grads.output[rows] += errors.dot(hidden[columns])
                d_hidden[columns] += errors.T.dot(self.weights.output[rows])
        d_hidden *= (hidden > 0).astype(hidden.dtype)
        grads.hidden[:] += (_blocks(d_hidden).mT @ _blocks(inputs)).sum(axis=0)
        grads.hidden_bias[:] += ones @ d_hidden
        d_inputs = (_blocks(d_hidden) @ self.weights.hidden).reshape(
            -1, grads.embeddings.shape[1]
        )
        _scatter_add_rows(grads.embeddings, contexts.ravel(), d_inputs[: contexts.size])

    def _tiles(self, targets: np.ndarray) -> list[np.ndarray]:
        """Sort the target indices by tree node and split them into tiles."""
        order = np.argsort(self._last_softmax.take(targets), kind="stable")
        return [
            order[start : start + _TILE_SIZE]
            for start in range(0, len(order), _TILE_SIZE)
        ]

    def _forward(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self.weights.embeddings.take(contexts, axis=0).reshape(
            len(contexts), -1
        )
        hidden = _blocks(inputs) @ np.ascontiguousarray(self.weights.hidden.T)
        # NumPy runs long vectorized loops for block-sized operands, but not for a row or a scalar.
        biases = np.tile(self.weights.hidden_bias, (_BLOCK, 1))
        hidden += biases
        np.maximum(hidden, np.zeros_like(biases), out=hidden)
        return inputs, hidden.reshape(-1, hidden.shape[-1])[: len(inputs)]

    def _choices(
        self, hidden: np.ndarray, targets: np.ndarray
    ) -> Iterator[_SoftmaxLevel]:
        """Yield each level's softmaxes along the targets' paths. Targets must be in tree order."""
        output = self.weights.output
        biases = self.weights.output_bias[:, None]
        positions = np.arange(len(targets))
        ones = np.ones(len(output), hidden.dtype)
        for token_to_softmax, row_offsets, choices in self._softmaxes:
            softmax_ids = token_to_softmax.take(targets)
            is_boundary = np.ones(len(targets) + 1, bool)
            is_boundary[1:-1] = softmax_ids[1:] != softmax_ids[:-1]
            is_boundary[::_SOFTMAX_BLOCK] = True
            (bounds,) = is_boundary.nonzero()
            starts = bounds[:-1]
            widths = bounds[1:] - bounds[:-1]
            nodes = softmax_ids[bounds[:-1]]
            row_starts = row_offsets[nodes]
            row_ends = row_offsets[nodes + 1]
            ends = (sizes := widths * (row_ends - row_starts)).cumsum()
            target_idx = choices.take(targets) * widths.repeat(widths)
            target_idx += (ends - sizes - starts).repeat(widths) + positions

            scores = np.zeros(ends[-1], hidden.dtype)
            blocks = []
            layout = np.array(
                [starts, bounds[1:], row_starts, row_ends, ends - sizes, ends]
            ).T
            for start, stop, row_start, row_end, begin, end in layout[
                sizes > widths
            ].tolist():
                block = scores[begin:end].reshape(row_end - row_start, -1)
                output[row_start:row_end].dot(hidden[start:stop].T, out=block)
                block += biases[row_start:row_end]
                blocks.append((slice(start, stop), slice(row_start, row_end), block))
            if not -_MAX_SAFE_LOGIT < scores.min() <= scores.max() < _MAX_SAFE_LOGIT:
                for _, _, block in blocks:
                    block -= block.max(axis=0)
            np.exp(scores, out=scores)
            totals = np.ones(len(targets), hidden.dtype)
            for columns, _, block in blocks:
                ones[: len(block)].dot(block, out=totals[columns])
            yield _SoftmaxLevel(scores, target_idx, totals, blocks)


@contextmanager
def _small_ufunc_buffers() -> Iterator[None]:
    """Shrink NumPy's ufunc buffer to avoid the overhead of copying broadcast operands into it."""
    with np.errstate():
        np.setbufsize(_BLOCK)
        yield


def _blocks(rows: np.ndarray) -> np.ndarray:
    """Reshape rows into a stack of fixed-size blocks, zero-padding the last one."""
    pad_size = -len(rows) % _BLOCK
    padded = np.pad(rows, [(0, pad_size), (0, 0)]) if pad_size else rows
    return padded.reshape(-1, _BLOCK, rows.shape[1])


def _scatter_add_rows(out: np.ndarray, index: np.ndarray, rows: np.ndarray) -> None:
    """Add each `rows[i]` to `out[index[i]]` in place."""
    if out.shape[1] % 2 == 0:
        # One complex addition does the work of two real ones.
        complex_dtype = np.result_type(out, np.complex64)
        out = out.view(complex_dtype)
        rows = rows.view(complex_dtype)
    index = index.astype(np.intp)
    for out_column, values in zip(out.T, rows.T, strict=True):
        np.add.at(out_column, index, values)
