"""Byte-level BPE encoding and decoding in NumPy.

Pieces of equal length form a matrix of token ids. In each round every row merges
its leftmost pair of lowest rank; finished rows leave the matrix. Pairs are found in
a hash table, and only the two pairs beside a merge are looked up again. Few pieces
are very long; those stand one after the other in a flat array, where a round merges
all occurrences of the lowest pair of a piece, so that the rounds follow the distinct
merges and not the length. Both give the ids that merging one pair at a time gives.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlewick.llm.pieces import PieceEncoder, tokenizer_path
from candlewick.session import ship_package

RANKS_FILE = "byte_bpe_50k.tiktoken"
MATRIX_WIDTH = 64
NO_PAIR = np.uint32(0xFFFFFFFF)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


class PairTable:
    """The rank of each pair of token ids that may merge, in an open-addressing hash table."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        bits = max(4, int(len(left) * 6).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, _EMPTY, np.uint64)
        self.ranks = np.full(1 << bits, NO_PAIR, np.uint32)
        keys, slots = self.place(left, right)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] == _EMPTY)
            self.keys[slots[free]] = keys[free]
            won = self.keys[slots] == keys
            self.ranks[slots[won]] = merged[won]
            keys, merged, slots = keys[~won], merged[~won], (slots[~won] + 1) & self.mask

    def place(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        return keys, ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges to, which is its rank, or ``NO_PAIR``."""
        keys, slots = self.place(left, right)
        there = self.keys[slots]
        found = np.where(there == keys, self.ranks[slots], NO_PAIR)
        open_ = np.flatnonzero((there != keys) & (there != _EMPTY))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.mask
            there = self.keys[slots[open_]]
            hit = there == keys[open_]
            found[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (there != _EMPTY)]
        return found


class Vocabulary:
    """Ranked byte strings with the matrices' merge rules."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.size = max(ranks.values()) + 1
        tokens = [b""] * self.size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.fromiter(map(len, tokens), np.int64, self.size)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.single = np.zeros(256, np.uint32)
        for value in range(256):
            self.single[value] = ranks[bytes([value])]
        pairs = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self.pairs = PairTable(*np.array(pairs or np.zeros((0, 3)), np.uint32).reshape(-1, 3).T)

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in one array, and the number of ids of each piece."""
        raw = [piece.encode() for piece in pieces]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        data = self.single[np.frombuffer(b"".join(raw), np.uint8)]
        starts = np.cumsum(lengths) - lengths
        counts = np.zeros(len(raw), np.int64)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        for length in np.unique(lengths[lengths <= MATRIX_WIDTH]):
            rows = np.flatnonzero(lengths == length)
            for own, tokens in self._merge_matrix(rows, data[starts[rows][:, None] + np.arange(length)]):
                counts[own] = tokens.shape[1]
                done.append((own, tokens))
        long = np.flatnonzero(lengths > MATRIX_WIDTH)
        for row in long:
            tokens = self._merge_long(data[starts[row] : starts[row] + lengths[row]])
            counts[row] = len(tokens)
            done.append((np.array([row]), tokens[None, :]))
        first = np.cumsum(counts) - counts
        ids = np.zeros(int(counts.sum()), np.uint32)
        for own, tokens in done:
            ids[first[own][:, None] + np.arange(tokens.shape[1])] = tokens
        return ids, counts

    def _merge_matrix(self, rows: np.ndarray, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield rows as they finish; all rows still in the matrix have merged equally often."""
        ranks = self.pairs.find(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(len(tokens), -1)
        while tokens.shape[1] > 1 and len(tokens):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(at)), at]
            ended = best == NO_PAIR
            if ended.any():
                yield rows[ended], tokens[ended]
                rows, tokens, ranks, at, best = (x[~ended] for x in (rows, tokens, ranks, at, best))
            each, width = np.arange(len(at)), tokens.shape[1] - 1
            keep = np.ones(tokens.shape, bool)
            keep[each, at + 1] = False
            tokens[each, at] = best
            tokens = tokens[keep].reshape(len(at), width)
            keep = keep[:, 1:]
            ranks = ranks[keep].reshape(len(at), width - 1)
            if width > 1:
                inner = np.flatnonzero(at < width - 1)
                ranks[inner, at[inner]] = self.pairs.find(best[inner], tokens[inner, at[inner] + 1])
                inner = np.flatnonzero(at > 0)
                ranks[inner, at[inner] - 1] = self.pairs.find(tokens[inner, at[inner] - 1], best[inner])
        if len(tokens):
            yield rows, tokens

    def _merge_long(self, tokens: np.ndarray) -> np.ndarray:
        """Merge all occurrences of the lowest pair, from the left and without overlap, until none is left."""
        ranks = self.pairs.find(tokens[:-1], tokens[1:])
        while len(ranks) and (best := ranks.min()) != NO_PAIR:
            at = np.flatnonzero(ranks == best)
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            tokens = tokens.copy()
            tokens[at] = best
            keep = np.ones(len(tokens), bool)
            keep[at + 1] = False
            tokens, ranks = tokens[keep], ranks[keep[1:]]
            at = at - np.arange(len(at))
            for pair in (at[at < len(ranks)], at[at > 0] - 1):
                ranks[pair] = self.pairs.find(tokens[pair], tokens[pair + 1])
        return tokens

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, and where each id's bytes start, with the end."""
        lengths = self.lengths[ids]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        return self.bytes[np.repeat(self.offsets[ids] - ends[:-1], lengths) + np.arange(ends[-1])], ends


@lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    """Read a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


@lru_cache(maxsize=4)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(vocabulary(path).encode)


def binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Slices of one array as an Arrow column of little-endian bytes."""
    values = np.ascontiguousarray(values)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer((offsets * values.itemsize).astype(np.int64)), pa.py_buffer(values)],
    ).cast(pa.binary())


def encode_texts(docs: DataFrame, ranks: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text, as columns ``key`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers as bytes. A null or empty
    text has no ids. Rows are kept one for one, repeated rows included, whatever
    their keys; other columns are left out, so their names cannot clash. ``ranks`` is the
    path of a rank file that every executor can read.
    """
    path = ranks or tokenizer_path(RANKS_FILE)
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(path)
        for batch in batches:
            for first, last, ids, offsets in encoder.batches(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), binary_rows(ids, offsets)], names=["key", "ids"]
                )

    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, ids binary").withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, ranks: str | None = None, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The bytes that ids stand for, as columns ``key``, ``ids`` and ``decoded``.

    Decoding the ids of a text gives its UTF-8 bytes. Null ids count as none.
    """
    path = ranks or tokenizer_path(RANKS_FILE)
    ship_package(encoded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                raw = [x or b"" for x in part.column(1).to_pylist()]
                counts = np.fromiter(map(len, raw), np.int64, len(raw)) // 4
                data, ends = words.decode(np.frombuffer(b"".join(raw), "<u4"))
                offsets = ends[np.concatenate(([0], np.cumsum(counts)))]
                yield pa.RecordBatch.from_arrays([*part.columns, binary_rows(data, offsets)], names=["key", "ids", "decoded"])

    rows = encoded.select(encoded[key].alias("key"), encoded[ids].alias("ids"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(decode, f"key {kind}, ids binary, decoded binary").withColumnRenamed("key", key)
