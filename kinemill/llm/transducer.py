"""A deterministic transducer that reads characters and emits BPE token counts.

In a left-to-right scan, the start of the current token is ambiguous. A state tracks every viable
*hypothesis*: the prefix read since the last token boundary, the candidate pieces it could become,
and the number of preceding tokens. The count common to all hypotheses is emitted, so states store
only small residuals and the state space is finite (weighted determinization; Mohri, 1997).

Real text uses only a small part of the transition table, so transitions are compiled lazily.
"""

import sys
from typing import NamedTuple

import numpy as np

from kinemill.llm.piece_vocabulary import SPACE_MARK, PieceVocabulary

START_STATE = 0
# Symbols 0-4 never merge, and their value is their token count: end of text, a single-character
# piece, or a byte-fallback character. Higher symbols are characters of multi-character pieces.
END, _LONERS = 0, 5
_UTF8_LIMITS = (0x80, 0x800, 0x10000)
# A transition is packed as `(target << _COUNT_BITS) | (count + 1)`. 0 means not yet compiled.
_COUNT_BITS = 8


class _State(NamedTuple):
    """The last piece and pending token count if the text ends here, plus the active hypotheses."""

    last_piece: str = ""
    owed: int = 0
    guesses: tuple[tuple[str, int, int], ...] = ()


class CountingTransducer:
    """Lazily built transition table for a vocabulary. State ids are assigned in discovery order."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self.vocabulary = vocabulary
        mergeable_chars = {
            char for piece in vocabulary.pieces if len(piece) > 1 for char in piece
        }
        self._letters = [""] * _LONERS + sorted(mergeable_chars)
        utf8_widths = (
            np.searchsorted(_UTF8_LIMITS, np.arange(sys.maxunicode + 1), "right") + 1
        )
        self._symbols = utf8_widths.astype(np.min_scalar_type(len(self._letters)))
        self._symbols[
            [ord(piece) for piece in vocabulary.pieces if len(piece) == 1]
        ] = 1
        self._symbols[list(map(ord, self._letters[_LONERS:]))] = range(
            _LONERS, len(self._letters)
        )
        self._symbols[ord(" ")] = self._symbols[ord(SPACE_MARK)]
        self._states = [_State()]
        self.forget_all_but(START_STATE)

    def __len__(self) -> int:
        return len(self._states)

    def symbols(self, code_points: np.ndarray | int) -> np.ndarray:
        """Map code points to input symbols."""
        return self._symbols[code_points]

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan each column of `symbols` from its start state. Return final states and counts."""
        counts = np.zeros(len(states), np.int32)
        for row in symbols:
            indices = states * len(self._letters) + row
            transitions = self._table.take(indices)
            if not transitions.all():
                self._compile(np.unique(indices[transitions == 0]))
                transitions = self._table.take(indices)
            counts += transitions & 2**_COUNT_BITS - 1
            states = transitions >> _COUNT_BITS
        return states, counts - len(symbols)

    def forget_all_but(self, state_id: int) -> int:
        """Reset the table to free memory, retaining the given state and returning its new id."""
        retained_state = self._states[state_id]
        self._states, self._numbers = [_State()], {_State(): START_STATE}
        self._table = np.zeros(2 * len(self._letters), np.int32)
        return self._number(retained_state)

    def _number(self, state: _State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _compile(self, indices: np.ndarray) -> None:
        transitions = []
        for index in indices.tolist():
            source_id, symbol = divmod(index, len(self._letters))
            target, emitted = self._transition(self._states[source_id], symbol)
            transitions.append(self._number(target) << _COUNT_BITS | emitted + 1)
        self._table[indices] = transitions
        if (required_size := len(self._states) * len(self._letters)) > len(self._table):
            resized = np.zeros(2 * required_size, np.int32)
            resized[: len(self._table)] = self._table
            self._table = resized

    def _transition(self, state: _State, symbol: int) -> tuple[_State, int]:
        if symbol < _LONERS:
            return _State(), state.owed + symbol
        char = self._letters[symbol]
        vocabulary = self.vocabulary
        new_hypothesis = "", vocabulary.followers(state.last_piece, char), state.owed
        hypotheses = []
        for prefix, candidates, prior_count in (*state.guesses, new_hypothesis):
            span = vocabulary.span(extended_prefix := prefix + char)
            candidates >>= span.start - vocabulary.span(prefix or char).start
            candidates &= (1 << len(span)) - 1
            # The text so far has a unique encoding, so exactly one hypothesis completes a piece.
            if candidates & 1 and vocabulary.pieces[span.start] == extended_prefix:
                last_piece, pending_count, candidates = (
                    extended_prefix,
                    prior_count + 1,
                    candidates - 1,
                )
            if candidates:
                hypotheses.append((extended_prefix, candidates, prior_count))
        emitted = min(
            [pending_count, *(prior_count for _, _, prior_count in hypotheses)]
        )
        residual_hypotheses = tuple(
            (prefix, candidates, prior_count - emitted)
            for prefix, candidates, prior_count in hypotheses
        )
        return _State(last_piece, pending_count - emitted, residual_hypotheses), emitted
