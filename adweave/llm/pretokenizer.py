r"""Vectorized pre-tokenization for byte-level BPE.

Produces the same pre-tokens as this pattern without running a regular expression:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that accounts for the pattern's lookahead. Each class
maps to a transition function of a small finite-state machine. Function composition is associative, so
a prefix scan computes the state at every position in a logarithmic number of array operations.
"""

import sys
import unicodedata
from enum import IntEnum
from functools import cache

import numpy as np

from adweave.llm.arrays import TextBatch

# Code point ranges with the Unicode White_Space property.
WHITE_SPACE = "9-D 20 85 A0 1680 2000-200A 2028-2029 202F 205F 3000"
# Letter and number ranges added in Unicode 15.1 and 16, which Python's unicodedata may not include.
RECENT_LETTERS = """1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B
    1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0
    2EBF0-2EE5D"""
RECENT_NUMBERS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class CharClass(IntEnum):
    """Context-dependent character class of a code point."""

    OTHER = 0
    LETTER = 1
    NUMBER = 2
    BLANK = 3  # whitespace followed by more whitespace or the end of the text
    LEADING_SPACE = 4  # a space followed by non-whitespace
    LAST_BLANK = 5  # any other whitespace followed by non-whitespace
    APOSTROPHE_1 = 6  # starts a one-letter contraction suffix
    APOSTROPHE_2 = 7  # starts a two-letter contraction suffix


class ScanState(IntEnum):
    """Scanner state, indicating which characters can extend the current pre-token."""

    NOTHING = 0
    OTHERS = 1
    LETTERS = 2
    NUMBERS = 3
    BLANKS = 4
    ANY_RUN = 5
    ONE_MORE = 6
    TWO_MORE = 7


_START_STATES = {
    CharClass.OTHER: ScanState.OTHERS,
    CharClass.LETTER: ScanState.LETTERS,
    CharClass.NUMBER: ScanState.NUMBERS,
    CharClass.BLANK: ScanState.BLANKS,
    CharClass.LEADING_SPACE: ScanState.ANY_RUN,
    CharClass.LAST_BLANK: ScanState.NOTHING,
    CharClass.APOSTROPHE_1: ScanState.ONE_MORE,
    CharClass.APOSTROPHE_2: ScanState.TWO_MORE,
}


def _transition(state: ScanState, char_class: CharClass) -> tuple[ScanState, bool]:
    """Return the next state and whether the code point starts a new pre-token."""
    if state in (ScanState.ONE_MORE, ScanState.TWO_MORE):
        return (
            ScanState.NOTHING if state == ScanState.ONE_MORE else ScanState.ONE_MORE
        ), False
    run_state = (
        ScanState.OTHERS
        if char_class in (CharClass.APOSTROPHE_1, CharClass.APOSTROPHE_2)
        else _START_STATES[char_class]
    )
    if run_state != ScanState.NOTHING and state in (run_state, ScanState.ANY_RUN):
        return run_state, False
    return _START_STATES[char_class], True


class Pretokenizer:
    """Splits text into pre-tokens using lookup tables of character classes and composed transition functions."""

    def __init__(self) -> None:
        self._kinds = _classify_code_points()
        self._starts_piece = np.array(
            [
                [_transition(state, char_class)[1] for char_class in CharClass]
                for state in ScanState
            ]
        )
        within_text = [
            tuple(_transition(state, char_class)[0] for state in ScanState)
            for char_class in CharClass
        ]
        at_text_start = [
            (_START_STATES[char_class],) * len(ScanState) for char_class in CharClass
        ]
        transitions = _composition_closure({*within_text, *at_text_start})
        transition_to_id = {
            transition: index for index, transition in enumerate(transitions)
        }
        self._within_text = np.array(
            [transition_to_id[transition] for transition in within_text], np.uint16
        )
        self._at_text_start = np.array(
            [transition_to_id[transition] for transition in at_text_start], np.uint16
        )
        self._composed = np.array(
            [
                [transition_to_id[_compose(f, g)] for g in transitions]
                for f in transitions
            ],
            np.uint16,
        )
        self._final_state = np.array(
            [transition[ScanState.NOTHING] for transition in transitions], np.uint8
        )

    def split(self, texts: TextBatch) -> TextBatch:
        """Return the pre-tokens of all texts as slices of the input buffer. Texts must be valid UTF-8."""
        code_points = np.frombuffer(
            texts.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        byte_offsets = np.flatnonzero((texts.data & 0xC0) != 0x80)
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[np.searchsorted(byte_offsets, texts.offsets)] = True

        char_classes = self._kinds_in_context(code_points, is_text_boundary)
        is_start = is_text_boundary[:-1].copy()
        transitions = self._within_text[char_classes]
        transitions[is_start] = self._at_text_start[char_classes[is_start]]
        states = self._final_state[self._scan(transitions)]
        is_start[1:] |= self._starts_piece[states[:-1], char_classes[1:]]
        return TextBatch(texts.data, np.append(byte_offsets[is_start], len(texts.data)))

    def _kinds_in_context(
        self, code_points: np.ndarray, is_text_boundary: np.ndarray
    ) -> np.ndarray:
        char_classes = self._kinds[code_points]
        is_blank = char_classes == CharClass.BLANK.value
        last_blanks = np.flatnonzero(
            is_blank[:-1] & ~is_blank[1:] & ~is_text_boundary[1:-1]
        )
        char_classes[last_blanks] = np.where(
            code_points[last_blanks] == ord(" "),
            CharClass.LEADING_SPACE,
            CharClass.LAST_BLANK,
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            char_classes[matches] = (
                CharClass.APOSTROPHE_1 if len(suffix) == 1 else CharClass.APOSTROPHE_2
            )
        return char_classes

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan: compose adjacent pairs, recurse, then fill in the remaining positions."""
        if len(transitions) < 2:
            return transitions
        prefixes = transitions.copy()
        prefixes[1::2] = self._scan(
            self._composed[transitions[:-1:2], transitions[1::2]]
        )
        prefixes[2::2] = self._composed[prefixes[1:-1:2], transitions[2::2]]
        return prefixes


def _compose(
    first: tuple[ScanState, ...], second: tuple[ScanState, ...]
) -> tuple[ScanState, ...]:
    return tuple(second[state] for state in first)


def _composition_closure(
    transitions: set[tuple[ScanState, ...]],
) -> list[tuple[ScanState, ...]]:
    while (
        new_transitions := {
            _compose(first, second) for first in transitions for second in transitions
        }
        - transitions
    ):
        transitions = transitions | new_transitions
    return sorted(transitions)


@cache
def _classify_code_points() -> np.ndarray:
    class_by_category = {"L": CharClass.LETTER, "N": CharClass.NUMBER}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    char_classes = np.array(
        [
            class_by_category.get(category[0], CharClass.OTHER)
            for category in categories
        ],
        np.uint8,
    )
    for ranges, char_class in (
        (WHITE_SPACE, CharClass.BLANK),
        (RECENT_LETTERS, CharClass.LETTER),
        (RECENT_NUMBERS, CharClass.NUMBER),
    ):
        for first, _, last in (entry.partition("-") for entry in ranges.split()):
            char_classes[int(first, 16) : int(last or first, 16) + 1] = char_class
    return char_classes
