r"""Pre-tokenize text into pieces for BPE, using a finite automaton instead of a regex.

The pieces are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character maps to a symbol that encodes its class and the lookahead the pattern needs. Each
symbol defines a state transition function. Function composition is associative, so a parallel
prefix scan finds the state at every character of every text in a few passes over one array.
"""

import numpy as np

from kinemill.llm import characters

# Contraction suffixes, which form a separate piece together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Whitespace is `_BLANK` before more whitespace or at the end of a text. Before any other character,
# a plain space is `_LEAD` and prefixes the next piece; other whitespace is `_LONE`, its own piece.
_LETTER, _NUMBER, _OTHER, _BLANK, _LEAD, _LONE, _APOSTROPHE_1, _APOSTROPHE_2 = (
    _SYMBOLS
) = range(8)
# States 0-4 mean that the current piece ends in the symbol with the same value.
_CLOSED, _OWES_1, _OWES_2 = range(5, 8)
_STATES = range(8)

_SYMBOL_OF_CLASS = {
    characters.OTHER: _OTHER,
    characters.LETTER: _LETTER,
    characters.MARK: _OTHER,
    characters.NUMBER: _NUMBER,
    characters.SPACE: _BLANK,
}


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether the symbol starts a new piece."""
    if symbol == _LETTER and state in (_OWES_1, _OWES_2):
        return (_CLOSED if state == _OWES_1 else _OWES_1), False
    if symbol in (_APOSTROPHE_1, _APOSTROPHE_2):
        if state in (_OTHER, _LEAD):
            return _OTHER, False
        return (_OWES_1 if symbol == _APOSTROPHE_1 else _OWES_2), True
    if symbol == _LONE:
        return _CLOSED, True
    return symbol, symbol == _LEAD or state not in (symbol, _LEAD)


class Pretokenizer:
    """Finds the piece boundaries in a batch of texts."""

    def __init__(self) -> None:
        class_to_symbol = np.array(
            [symbol for _, symbol in sorted(_SYMBOL_OF_CLASS.items())]
        )
        self._symbol_of = class_to_symbol.astype(np.uint8)[
            characters.build_char_class_table()
        ]
        transitions = np.array(
            [[_transition(state, symbol) for state in _STATES] for symbol in _SYMBOLS]
        )
        self._opens = transitions[:, :, 1].astype(bool).ravel()

        # Enumerate all compositions of the transitions. Function `s` always returns state `s`.
        symbol_funcs = [
            tuple(next_states) for next_states in transitions[:, :, 0].tolist()
        ]
        funcs = [(state,) * len(_STATES) for state in _STATES] + [tuple(_STATES)]
        for prefix_func in funcs:
            compositions = dict.fromkeys(
                _compose_transitions(prefix_func, func) for func in symbol_funcs
            )
            funcs += [composed for composed in compositions if composed not in funcs]
        self._function_of = np.array(
            [funcs.index(func) for func in symbol_funcs], np.uint8
        )
        self._composed = np.zeros((len(funcs), 256), np.uint8)
        for row, first in zip(self._composed, funcs, strict=True):
            row[: len(funcs)] = [
                funcs.index(_compose_transitions(first, second)) for second in funcs
            ]

    def cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each piece in the UTF-8 texts, plus the end offset."""
        code_points, offsets, text_bounds = characters.decode(data, bounds)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[text_bounds] = True
        symbols = self._symbols(code_points, is_boundary)
        states = self._states(symbols, np.flatnonzero(is_boundary[:-1]))
        is_boundary[1:-1] |= self._opens.take(symbols[1:] * len(_STATES) + states[:-1])
        return offsets[is_boundary]

    def _symbols(self, code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        symbols = self._symbol_of.take(code_points)
        last_spaces = np.flatnonzero(
            (symbols[:-1] == _BLANK) & (symbols[1:] != _BLANK) & ~is_boundary[1:-1]
        )
        symbols[last_spaces] = np.where(
            code_points[last_spaces] == ord(" "), _LEAD, _LONE
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for lookahead, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + lookahead]]
                matches = matches[code_points[matches + lookahead] == ord(letter)]
            symbols[matches] = _APOSTROPHE_1 if len(suffix) == 1 else _APOSTROPHE_2
        return symbols

    def _states(self, symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the state after each symbol. The scan stops once every function is constant."""
        func_ids = self._function_of.take(symbols)
        func_ids[text_starts] = self._composed[_CLOSED, func_ids[text_starts]]
        stride = 1
        while func_ids.max(initial=0) >= len(_STATES):
            pairs = func_ids[:-stride].astype(np.uint16) << 8 | func_ids[stride:]
            func_ids[stride:] = self._composed.take(pairs)
            stride *= 2
        return func_ids


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)
