"""Convert texts to code point arrays and tokenize them into words, numbers and punctuation."""

import unicodedata
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from specloom.llm.arrays import find_runs_from_breaks

# Character classes. LETTER covers lowercase letters, caseless letters and combining marks.
SPACE, SYMBOL, DIGIT, IDEOGRAPH, LETTER, CAPITAL = range(6)

# From this code point on, nearly all assigned characters are ideographs, and all are caseless.
_FIRST_RARE_IDEOGRAPH = 0x20000


def to_code_points(text: str) -> np.ndarray:
    """Return the code points of a text as unsigned integers."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point."""
    return _build_char_class_table().take(code_points, mode="clip")


def to_lower_case(code_points: np.ndarray) -> np.ndarray:
    """Convert each code point to lowercase."""
    return code_points ^ _build_case_xor_table().take(code_points, mode="clip")


class Tokens(NamedTuple):
    """The tokens of a batch of texts, stored as spans of their concatenated code points."""

    points: np.ndarray
    kinds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray


def split_tokens(texts: Sequence[str]) -> Tokens:
    """Tokenize texts into runs of letters, runs of digits, runs of the same symbol, and single ideographs.

    ``owners`` holds the index of each token's source text.
    """
    code_points = to_code_points("\n".join(texts) + "\n")
    char_classes = classify_code_points(code_points)
    caseless_classes = np.minimum(char_classes, LETTER)
    is_new_symbol = (char_classes[1:] == SYMBOL) & (code_points[1:] != code_points[:-1])
    starts, lengths = find_runs_from_breaks(
        (caseless_classes[1:] != caseless_classes[:-1])
        | (char_classes[1:] == IDEOGRAPH)
        | is_new_symbol
    )
    non_space_indices = np.flatnonzero(char_classes[starts] != SPACE)
    starts = starts[non_space_indices]
    lengths = lengths[non_space_indices]
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    text_indices = np.arange(len(texts)).repeat(
        np.diff(starts.searchsorted(text_ends), prepend=0)
    )
    return Tokens(code_points, char_classes, starts, starts + lengths, text_indices)


@cache
def _build_char_class_table() -> np.ndarray:
    return np.array(
        [
            _classify_char(chr(code_point))
            for code_point in range(_FIRST_RARE_IDEOGRAPH + 1)
        ],
        np.uint8,
    )


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        return CAPITAL
    if category[0] in "LM":
        return IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else LETTER
    if category[0] == "N":
        return DIGIT
    return SPACE if character.isspace() else SYMBOL


@cache
def _build_case_xor_table() -> np.ndarray:
    return np.array(
        [
            code_point ^ ord(chr(code_point).lower()[0])
            for code_point in range(_FIRST_RARE_IDEOGRAPH + 1)
        ],
        np.uint32,
    )
