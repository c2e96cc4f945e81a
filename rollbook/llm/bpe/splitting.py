r"""Pre-tokenisation using a prefix scan over character classes.

Produces the same pieces as the standard byte-level BPE regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

With two characters of lookahead, this regex is a small finite-state machine in which each character
defines a state transition function. Function composition is associative, so a vectorised prefix
scan computes the state after every character without a per-character loop.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Character classes. QUOTE_n starts an n-letter contraction. LAST_* is whitespace directly before non-whitespace.
LETTER, NUMBER, OTHER, WHITE, LAST_SPACE, LAST_WHITE, QUOTE_1, QUOTE_2 = range(8)
# States: between pieces, after a piece's leading space, inside a run, or with n contraction letters left (OWING_n).
BETWEEN, LEADING, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_WHITE, OWING_1, OWING_2 = range(
    8
)

_CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")
_RUN_STATES = {
    LETTER: IN_LETTERS,
    NUMBER: IN_NUMBERS,
    OTHER: IN_OTHERS,
    QUOTE_1: IN_OTHERS,
    QUOTE_2: IN_OTHERS,
}
_PIECE_START_STATES = _RUN_STATES | {
    WHITE: IN_WHITE,
    LAST_SPACE: LEADING,
    LAST_WHITE: BETWEEN,
    QUOTE_1: OWING_1,
    QUOTE_2: OWING_2,
}
_UNCLASSIFIED = 255


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether the character starts a new piece."""
    if char_class == LETTER and state in (OWING_1, OWING_2):
        return (BETWEEN if state == OWING_1 else OWING_1), False
    if char_class in _RUN_STATES and state in (LEADING, _RUN_STATES[char_class]):
        return _RUN_STATES[char_class], False
    return _PIECE_START_STATES[char_class], (state, char_class) != (IN_WHITE, WHITE)


class PreTokenizer:
    """Finds piece boundaries. Caches code point classes and precomputes the transition composition table."""

    def __init__(self):
        self._classes = np.full(0x110000, _UNCLASSIFIED, np.uint8)
        transitions = np.array(
            [
                [_transition(state, char_class) for char_class in range(8)]
                for state in range(8)
            ],
            np.uint8,
        )
        self._first_state = transitions[BETWEEN, :, 0]
        self._starts_piece = transitions[:, :, 1].astype(bool).ravel()

        # Number the constant functions first, so that each one's id equals the state it returns.
        class_functions = [
            tuple(transitions[:, char_class, 0].tolist()) for char_class in range(8)
        ]
        functions = list(
            dict.fromkeys([(state,) * 8 for state in range(8)] + class_functions)
        )
        for first in functions:
            functions += sorted(
                {_compose_transitions(first, second) for second in class_functions}
                - set(functions)
            )
        function_ids = {function: index for index, function in enumerate(functions)}
        self._function_of = np.array(
            [function_ids[function] for function in class_functions], np.uint8
        )
        self._compose = np.array(
            [
                [function_ids[_compose_transitions(a, b)] for b in functions]
                for a in functions
            ],
            np.uint8,
        )

    def piece_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte position of each piece in the UTF-8 texts delimited by `offsets`."""
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        is_text_boundary = np.zeros(len(code_points) + 2, bool)
        is_text_boundary[np.searchsorted(char_offsets, offsets)] = True
        char_classes = self._with_look_ahead(code_points, is_text_boundary)
        text_starts = np.flatnonzero(is_text_boundary[: len(code_points)])

        prev_states = np.roll(self._states_after(char_classes, text_starts), 1)
        prev_states[text_starts] = BETWEEN
        return char_offsets[self._starts_piece.take(prev_states * 8 + char_classes)]

    def _states_after(
        self, char_classes: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        """Compute the state after each character with a doubling prefix scan.

        A constant function does not depend on earlier input, so the scan stops once all functions are constant.
        """
        function_ids = self._function_of.take(char_classes)
        function_ids[text_starts] = self._first_state[char_classes[text_starts]]
        stride = 1
        while function_ids.max(initial=0) >= 8:
            pairs = (
                function_ids[:-stride].astype(np.uint16) * len(self._compose)
                + function_ids[stride:]
            )
            function_ids[stride:] = self._compose.take(pairs)
            stride *= 2
        return function_ids

    def _with_look_ahead(
        self, code_points: np.ndarray, is_text_boundary: np.ndarray
    ) -> np.ndarray:
        char_classes = self._classify(code_points)
        is_whitespace = char_classes == WHITE
        run_ends = np.flatnonzero(
            is_whitespace[:-1]
            & ~is_whitespace[1:]
            & ~is_text_boundary[1 : len(code_points)]
        )
        char_classes[run_ends] = np.where(
            code_points[run_ends] == ord(" "), LAST_SPACE, LAST_WHITE
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            char_classes[matches] = QUOTE_1 if len(suffix) == 1 else QUOTE_2
        return char_classes

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._classes.take(code_points)
        unseen = np.unique(code_points[char_classes == _UNCLASSIFIED])
        if not len(unseen):
            return char_classes
        # Arrow's Unicode tables are newer than Python's, but it treats four ASCII separators as whitespace.
        characters = pa.array(map(chr, unseen.tolist()))
        predicates = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
        is_letter, is_number, is_whitespace = (
            np.asarray(predicate(characters)) for predicate in predicates
        )
        is_whitespace = is_whitespace & ((unseen < 0x1C) | (unseen > 0x1F))
        self._classes[unseen] = np.select(
            [is_letter, is_number, is_whitespace], [LETTER, NUMBER, WHITE], OTHER
        )
        return self._classes.take(code_points)


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)
