"""Forward-backward for linear-chain conditional random fields, vectorized over many sequences.

The sequences are concatenated into one chain whose state resets at each sequence start. The chain
is split into equal-length blocks that are processed in parallel, each from an initial guess of its
incoming message. Whenever the previous block emits a different message, a block is recomputed until
it converges to its earlier values. The effect of the initial message decays quickly, so this
usually takes a few steps. One long text therefore needs no more array operations than many short
ones, and the cost per position is only quadratic in the number of labels.
"""

from collections.abc import Callable, Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np

# Lower bound on a label's potential relative to the largest, so products can't all underflow.
_MIN_POTENTIAL = 1e-12
# Relative tolerance for comparing messages, in multiples of machine epsilon.
_ROUNDING_ERRORS = 32


class Messages(NamedTuple):
    """Unnormalized forward and backward messages, indexed by label and position."""

    forward: np.ndarray
    backward: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        return _normalize(self.forward * self.backward)


def compute_potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate `scores[label, position]`, scaled so that each position's maximum is 1."""
    return np.maximum(np.exp(scores - scores.max(axis=0)), _MIN_POTENTIAL)


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> Messages:
    """Compute messages for potentials `emissions[label, position]` and `transitions[from, to]`.

    `starts` holds the start position of each sequence.
    """
    count = emissions.shape[1]
    ((_, messages),) = chunked_forward_backward(
        lambda _: emissions, count, transitions, starts, max(count, 1)
    )
    return messages


def chunked_forward_backward(
    get_emissions: Callable[[slice], np.ndarray],
    count: int,
    transitions: np.ndarray,
    starts: np.ndarray,
    chunk_size: int,
) -> Iterator[tuple[slice, Messages]]:
    """Run `forward_backward` over `count` positions, holding `chunk_size` in memory at a time.

    `get_emissions` is called twice for every chunk except the first.
    """
    chunks = [
        slice(start, min(start + chunk_size, count))
        for start in range(0, max(count, 1), chunk_size)
    ]
    is_start = np.zeros(count + 1, bool)
    is_start[starts] = is_start[[0, count]] = True

    def sweep_backward(
        emissions: np.ndarray, chunk: slice, initial: np.ndarray
    ) -> np.ndarray:
        boundaries = is_start[chunk.start : chunk.stop + 1]
        return _sweep(emissions[:, ::-1], transitions, boundaries[::-1], initial)[
            :, ::-1
        ]

    forward_init = np.ones(len(transitions), transitions.dtype)
    backward_inits = [forward_init]
    for chunk in reversed(chunks[1:]):
        backward_inits.append(
            sweep_backward(get_emissions(chunk), chunk, backward_inits[-1])[:, 0].copy()
        )
    for chunk in chunks:
        emissions = get_emissions(chunk)
        forward = _sweep(
            emissions,
            transitions.T,
            is_start[chunk.start : chunk.stop + 1],
            forward_init,
        )
        backward = sweep_backward(emissions, chunk, backward_inits.pop())
        forward_init = forward[:, -1].copy()
        yield chunk, Messages(forward[:, :-1] * emissions, backward[:, 1:])


def expected_transitions(
    messages: Messages,
    emissions: np.ndarray,
    transitions: np.ndarray,
    starts: np.ndarray,
) -> np.ndarray:
    """Return the expected count of each label-to-label transition within the sequences."""
    positions = np.setdiff1d(np.arange(1, emissions.shape[1]), starts)
    forward = messages.forward[:, positions - 1]
    backward = emissions[:, positions] * messages.backward[:, positions]
    return transitions * (
        (forward / (forward * (transitions @ backward)).sum(axis=0)) @ backward.T
    )


def _sweep(
    emissions: np.ndarray,
    transitions: np.ndarray,
    resets: np.ndarray,
    initial: np.ndarray,
) -> np.ndarray:
    """Return the incoming message at each position, plus the one after the last position.

    The message is `initial` at the first position, and all ones wherever `resets` is true.
    """
    num_labels, count = emissions.shape
    block_size = isqrt(count // 16) + 1
    num_blocks = count // block_size + 1
    padded = np.pad(
        emissions, [(0, 0), (0, num_blocks * block_size - count)], constant_values=1
    )
    block_emissions = np.ascontiguousarray(
        padded.reshape(num_labels, num_blocks, block_size).transpose(2, 0, 1)
    )
    resets = (
        np.pad(resets, (0, num_blocks * block_size - len(resets)))
        .reshape(num_blocks, block_size)
        .T
    )
    tolerance = _ROUNDING_ERRORS * np.finfo(block_emissions.dtype).eps

    def exceeds_tolerance(new: np.ndarray, old: np.ndarray) -> np.ndarray:
        return (abs(new - old) > tolerance * new).any(axis=0)

    incoming = np.zeros_like(block_emissions)
    active = np.arange(num_blocks)
    message = np.ones((num_labels, num_blocks), block_emissions.dtype)
    message[:, 0] = initial
    while len(active):
        is_first_pass = len(active) == num_blocks
        for step in range(block_size):
            selected = slice(None) if is_first_pass else active
            message[:, resets[step, selected]] = 1
            if not is_first_pass:
                # A block that has converged to its earlier values needs no further steps.
                has_changed = exceeds_tolerance(message, incoming[step][:, active])
                selected = active = active[has_changed]
                message = message[:, has_changed]
                if not len(active):
                    break
            incoming[step][:, selected] = message
            message = transitions @ _normalize(
                message * block_emissions[step][:, selected]
            )
        has_next = active + 1 < num_blocks
        active = active[has_next] + 1
        message = message[:, has_next]
    return incoming.transpose(1, 2, 0).reshape(num_labels, -1)[:, : count + 1]


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)
