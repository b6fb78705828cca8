r"""Regex-free pre-tokenisation: split text into the pieces that byte-level BPE encodes separately.

The pieces are equivalent to the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Characters are classified with a two-character lookahead, then a small finite-state machine finds the boundaries. Each
class defines a state transition function. Function composition is associative, so the state before every character can
be computed with a prefix scan in O(log n) array operations.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barflow.llm.ragged import get_bytes_and_offsets, lengths_to_offsets
from barflow.llm.words import code_points

# Character classes. LAST_SPACE and LAST_WHITE mark the last character of a whitespace run followed by more text. The
# apostrophe is a SHORT_CLITIC in 's, 't, 'm and 'd, and a LONG_CLITIC in 're, 've and 'll.
CLASSES = (
    LETTER,
    DIGIT,
    OTHER,
    WHITE,
    LAST_SPACE,
    LAST_WHITE,
    SHORT_CLITIC,
    LONG_CLITIC,
) = range(8)
# States. Each of the first four represents a run of the character class with the same value.
STATES = (
    IN_LETTERS,
    IN_DIGITS,
    IN_OTHERS,
    IN_WHITE,
    AFTER_SPACE,
    BETWEEN,
    ONE_TO_GO,
    TWO_TO_GO,
) = range(8)

SHORT_CLITICS = "stmd"
LONG_CLITICS = ("re", "ve", "ll")
SEPARATOR_CONTROLS = slice(
    0x1C, 0x20
)  # Arrow treats these as whitespace; Unicode's White_Space property does not


def step(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether the character starts a new piece."""
    if state in (ONE_TO_GO, TWO_TO_GO):
        return (BETWEEN if state == ONE_TO_GO else ONE_TO_GO), False
    if char_class in (LAST_SPACE, LAST_WHITE):
        return (AFTER_SPACE if char_class == LAST_SPACE else BETWEEN), True
    if char_class in (SHORT_CLITIC, LONG_CLITIC):
        if state in (IN_OTHERS, AFTER_SPACE):
            return IN_OTHERS, False
        return (ONE_TO_GO if char_class == SHORT_CLITIC else TWO_TO_GO), True
    return char_class, state not in (char_class, AFTER_SPACE)


class Pretokeniser:
    """Vectorised pre-tokeniser with lookup tables for character classes and transition function composition."""

    def __init__(self):
        self._class_of = _classes_of_code_points()
        self._begins = np.array(
            [[step(state, char_class)[1] for char_class in CLASSES] for state in STATES]
        )
        class_transitions = [
            tuple(step(state, char_class)[0] for state in STATES)
            for char_class in CLASSES
        ]
        reset = (BETWEEN,) * len(STATES)
        transitions = _closure({*class_transitions, reset})
        ids = {transition: np.uint16(i) for i, transition in enumerate(transitions)}
        self._function_of = np.array(
            [ids[transition] for transition in class_transitions]
        )
        self._reset = ids[reset]
        self._then = np.array(
            [
                [ids[_then(first, second)] for second in transitions]
                for first in transitions
            ]
        )
        self._from_start = np.array(
            [transition[BETWEEN] for transition in transitions], np.uint8
        )

    def piece_starts(self, texts: pa.Array) -> np.ndarray:
        """Return each piece's start offset in the concatenated UTF-8 bytes of all texts. No piece spans two texts."""
        chars, lengths = code_points(texts)
        last_idx = lengths_to_offsets(lengths)[1:][lengths > 0] - 1
        classes = self._classify(chars, last_idx)
        transitions = self._function_of[classes]
        transitions[last_idx] = self._reset
        states = np.roll(self._from_start[self._scan(transitions)], 1)
        char_offsets = np.flatnonzero(get_bytes_and_offsets(texts)[0] & 0xC0 != 0x80)
        return char_offsets[self._begins[states, classes]]

    def _classify(self, chars: np.ndarray, last_idx: np.ndarray) -> np.ndarray:
        lookahead = np.roll(chars, -1)
        lookahead[last_idx] = ord(" ")  # treat the end of each text as whitespace
        classes = self._class_of[chars]
        whitespace_ends = np.flatnonzero(
            (classes == WHITE) & (self._class_of[lookahead] != WHITE)
        )
        classes[whitespace_ends] = np.where(
            chars[whitespace_ends] == ord(" "), LAST_SPACE, LAST_WHITE
        )
        apostrophes = np.flatnonzero(chars == ord("'"))
        first = lookahead[apostrophes]
        second = lookahead.take(apostrophes + 1, mode="clip")
        classes[apostrophes[np.isin(first, list(map(ord, SHORT_CLITICS)))]] = (
            SHORT_CLITIC
        )
        for clitic in LONG_CLITICS:
            classes[
                apostrophes[(first == ord(clitic[0])) & (second == ord(clitic[1]))]
            ] = LONG_CLITIC
        return classes

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan: compose adjacent pairs, recurse, then fill in the even positions."""
        if len(transitions) < 2:
            return transitions
        prefixes = transitions.copy()
        prefixes[1::2] = self._scan(self._then[transitions[:-1:2], transitions[1::2]])
        prefixes[2::2] = self._then[prefixes[1:-1:2], transitions[2::2]]
        return prefixes


def _then(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)


def _closure(generators: set[tuple]) -> list[tuple]:
    transitions = set(generators)
    while (
        new_transitions := {
            _then(first, second) for first in transitions for second in generators
        }
        - transitions
    ):
        transitions |= new_transitions
    return sorted(transitions)


def _classes_of_code_points() -> np.ndarray:
    """Classify every code point as a letter, digit, whitespace or other, using Arrow's Unicode tables."""
    classes = np.full(0x110000, OTHER, np.uint8)
    valid_points = np.r_[
        :0xD800, 0xE000 : len(classes)
    ]  # skip surrogates, which are not valid in UTF-8
    characters = pa.array(
        map(chr, valid_points.tolist()), pa.string(), size=len(valid_points)
    )
    for char_class, predicate in (
        (LETTER, pc.utf8_is_alpha),
        (DIGIT, pc.utf8_is_numeric),
        (WHITE, pc.utf8_is_space),
    ):
        classes[valid_points[predicate(characters).to_numpy(zero_copy_only=False)]] = (
            char_class
        )
    classes[SEPARATOR_CONTROLS] = OTHER
    return classes
