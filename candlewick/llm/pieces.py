"""Splitting text into byte-level BPE pieces and encoding each distinct piece once.

Byte-level BPE never merges across the pieces of its split pattern, so a text's
token ids are those of its pieces, one after the other. Pieces repeat a great
deal. These helpers work on whole Arrow batches: find all piece boundaries with
NumPy, hash the pieces, encode only pieces that a worker has not seen yet, and
gather the ids of all documents from that cache. Batches are taken in chunks of
about a million characters, so memory follows the longest text, not the batch.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# The split pattern of the vocabulary files: contractions, then letters, numbers or
# other signs with at most one space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode's White_Space characters, as inclusive ranges.
WHITE_SPACE = [(0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
               (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000)]
CHUNK_CHARS = 1 << 20
LONG_SPAN = 64
CACHED_PIECES = 4_000_000

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of each code point: other, letter, number or white space."""
    import regex

    classes = np.zeros(0x110000, np.uint8)
    characters = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    for pattern, value in ((r"\p{L}+", _LETTER), (r"\p{N}+", _NUMBER)):
        for run in regex.finditer(pattern, characters):
            classes[run.start() : run.end()] = value
    for first, last in WHITE_SPACE:
        classes[first : last + 1] = _SPACE
    return classes


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            factors = np.full(max(n, CHUNK_CHARS + 1), _BASE, np.uint64)
            factors[0] = 1
            self.up = np.multiply.accumulate(factors)
            factors[1:] = _BASE_INVERSE
            self.down = np.multiply.accumulate(factors)
        return self.up, self.down


POWERS = Powers()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits (an invertible finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``values``; equal spans have equal hashes wherever they stand.

    Long spans get a digest of their bytes: for some regular ones of over 512 values the sum of powers is the
    same whatever the base.
    """
    up, down = POWERS.upto(len(values) + 1)
    sums = np.empty(len(values) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    for i in np.flatnonzero(ends - starts > LONG_SPAN):
        span = values[starts[i] : ends[i]].astype(np.uint32)
        hashes[i] = int.from_bytes(hashlib.blake2b(span.tobytes(), digest_size=8).digest(), "little")
    return hashes


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into chunks of rows: first row, last row + 1, code points, each row's offset.

    A chunk ends once it holds ``CHUNK_CHARS`` characters; a longer text has a
    chunk of its own. Null texts are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    lengths = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_CHARS, "right")) - 1)
        joined = "".join(x for x in texts.slice(first, last - first).to_pylist() if x)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        yield first, last, codes, offsets[first : last + 1] - offsets[first]
        first = last


def piece_starts(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where each piece of the split pattern starts; ``rows`` holds the rows' offsets and the end."""
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    classes = character_classes()[codes]
    row_start = np.zeros(n + 1, bool)
    row_start[rows] = True
    starts = np.ones(n + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=starts[1:n])
    starts |= row_start
    # White space before a sign of the same row gives up its last character, and a
    # blank there joins the piece that follows.
    before = np.flatnonzero((classes[:-1] == _SPACE) & starts[1:n] & ~row_start[1:n])
    starts[before] = True
    starts[before[codes[before] == 0x20] + 1] = False
    # Contractions: a lone apostrophe that starts a piece takes the one or two letters after it.
    lone = np.flatnonzero((codes[:-1] == 0x27) & starts[: n - 1] & starts[1:n] & ~row_start[1:n] & (classes[1:] == _LETTER))
    if len(lone):
        one, two = codes[lone + 1], codes[np.minimum(lone + 2, n - 1)]
        inside = ~starts[lone + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = inside & (((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l"))))
        starts[lone[short | long] + 1] = False
        starts[lone[short] + 2] = True
        starts[lone[long] + 3] = True
    return np.flatnonzero(starts[:n])


class PieceEncoder:
    """Token ids of whole texts from a cache of encoded pieces.

    ``encode`` turns a list of distinct pieces into their ids, all in one array,
    and the number of ids of each. The cache starts afresh when it holds
    ``CACHED_PIECES`` pieces; this changes memory and time, never results.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> None:
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids: list[np.ndarray] = []
        self.flat = np.zeros(0, np.uint32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys

    def add(self, keys: np.ndarray, pieces: list[str]) -> None:
        ids, counts = self.encode(pieces)
        first = len(self.flat) + np.cumsum(counts) - counts
        self.flat = np.concatenate((self.flat, ids.astype(np.uint32)))
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys = np.insert(self.keys, at, keys[order])
        self.first = np.insert(self.first, at, first[order])
        self.count = np.insert(self.count, at, counts[order])

    def batches(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For each chunk of rows: first row, last row + 1, all ids, and the rows' offsets in them."""
        for first, last, codes, rows in text_chunks(texts):
            starts = piece_starts(codes, rows)
            ends = np.append(starts[1:], len(codes))
            which, distinct = pd.factorize(span_hashes(codes, starts, ends))
            at, known = self.find(distinct)
            if not known.all():
                if len(self.keys) > CACHED_PIECES:
                    self.clear()
                    known[:] = False
                example = np.empty(len(distinct), np.int64)
                example[which[::-1]] = np.arange(len(which))[::-1]
                new = example[~known]
                text = codes.tobytes().decode("utf-32-le")
                self.add(distinct[~known], [text[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())])
                at, _ = self.find(distinct)
            counts = self.count[at][which]
            totals = np.concatenate(([0], np.cumsum(counts)))
            ids = self.flat[np.repeat(self.first[at][which] - totals[:-1], counts) + np.arange(totals[-1])]
            yield first, last, ids, totals[np.searchsorted(starts, rows)]


def byte_letters() -> str:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return "".join(chr(b if b in visible else next(hidden)) for b in range(256))


def library_encode(path: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Encode pieces with the ``tokenizers`` library; names of special tokens are ordinary text."""
    from tokenizers import Tokenizer

    model, letters = Tokenizer.from_file(path).model, byte_letters()

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [[t.id for t in model.tokenize(p.encode().decode("latin-1").translate(letters))] for p in pieces]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(counts.sum())), counts

    return encode


@lru_cache(maxsize=4)
def library_encoder(path: str) -> PieceEncoder:
    """This worker's encoder for one vocabulary file of the ``tokenizers`` library."""
    return PieceEncoder(library_encode(path))
