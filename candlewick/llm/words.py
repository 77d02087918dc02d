"""Words of whole texts as hashed arrays.

A word is a run of letters and numbers in lower case. Working on hashes in NumPy keeps
a task's memory at a few numbers a word and avoids a Python string for each.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from candlewick.llm.pieces import character_classes, mixed, span_hashes

_LETTER_OR_NUMBER = (1, 2)


class Words(NamedTuple):
    """All words of some rows in order: hash, first and last character, and each row's offset with the end."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


@lru_cache(maxsize=1)
def lower_case() -> np.ndarray:
    """The lower-case form of each code point that has one of a single character, else itself."""
    codes = np.arange(0x110000, dtype=np.uint32)
    plain = np.where((codes >= 0xD800) & (codes < 0xE000) | (codes == 0x130), 0x20, codes).astype(np.uint32)
    lowered = np.frombuffer(plain.tobytes().decode("utf-32-le").lower().encode("utf-32-le"), np.uint32)
    return np.where(plain == codes, lowered, codes)


def find_words(codes: np.ndarray, rows: np.ndarray) -> Words:
    """The words of a chunk of texts; ``rows`` holds the rows' offsets in ``codes`` and the end."""
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = np.isin(character_classes(), _LETTER_OR_NUMBER)[codes] if len(codes) else False
    edge = inside[1:] != inside[:-1]
    joined = rows[1:-1][inside[rows[1:-1]] & inside[rows[1:-1] + 1]]  # a text's last word and the next one's first
    joined = np.unique(joined)
    edges = np.sort(np.concatenate((np.flatnonzero(edge), joined, joined)))
    starts, ends = edges[::2], edges[1::2]
    return Words(span_hashes(lower_case()[codes], starts, ends), starts, ends, np.searchsorted(starts, rows))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each row, and the rows' offsets with the end.

    A row with fewer words, but not without any, has one shingle of all its words.
    """
    counts = np.diff(words.rows)
    per_row = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    offsets = np.concatenate(([0], np.cumsum(per_row)))
    first = np.repeat(words.rows[:-1] - offsets[:-1], per_row) + np.arange(offsets[-1])
    last = np.repeat(words.rows[1:], per_row)
    padded = np.append(words.hashes, np.zeros(size, np.uint64))
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        word = padded[first + k]
        word[first + k >= last] = 0
        total = total * np.uint64(0xD6E8FEB86659FD93) + word
    return mixed(total), offsets
