"""A store of token ids: wavelet matrices in Parquet, one shard a row.

A wavelet matrix keeps ids as bit-planes, the highest bit first. Each plane is sorted
stably by the bits before it, and a directory holds the number of ones before every
block. That takes as many bits a token as the vocabulary needs and still answers, without
unpacking the shard: which id stands at a place, how often an id occurs up to a place,
and where its k-th occurrence is. Spark's writer commits the shards, so a lost executor
leaves no partial file, and any file system that Spark reaches will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.bpe import binary_rows
from candlewick.llm.packing import TOKENIZER_FILE
from candlewick.llm.pieces import library_encoder, tokenizer_path
from candlewick.llm.token_runs import add_base, encoded_runs
from candlewick.session import ship_package

BLOCK_BYTES = 64
SHARD_TOKENS = 1 << 21


class WaveletMatrix:
    """Bit-planes of one shard, each with the ones before every block of ``BLOCK_BYTES``."""

    def __init__(self, length: int, planes: list[np.ndarray], ones: list[np.ndarray]) -> None:
        self.length, self.planes, self.ones = length, planes, ones
        self.zeros = [length - int(counts[-1]) for counts in ones]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """The matrix of some ids, with as many planes as the largest of them needs."""
        bits = max(int(ids.max(initial=0)).bit_length(), 1)
        values = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes, ones = [], []
        for bit in range(bits - 1, -1, -1):
            high = (values >> bit) & 1 == 1
            plane = np.packbits(high)
            counts = np.bitwise_count(plane).astype(np.int64)
            ones.append(np.append(0, np.add.reduceat(counts, np.arange(0, len(counts), BLOCK_BYTES))).cumsum() if len(counts) else np.zeros(1, np.int64))
            planes.append(plane)
            values = np.concatenate((values[~high], values[high]))
        return cls(len(ids), planes, ones)

    def ids(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            high = np.unpackbits(self.planes[level], count=self.length).view(bool)
            zeros, before = self.zeros[level], values
            values = np.empty_like(before)
            values[~high] = before[:zeros]
            values[high] = before[zeros:] | (1 << (len(self.planes) - 1 - level))
        return values.astype(np.uint32)

    def _ones_before(self, level: int, place: int) -> int:
        block, byte = place // (8 * BLOCK_BYTES), place // 8
        count = int(self.ones[level][block]) + int(np.bitwise_count(self.planes[level][block * BLOCK_BYTES : byte]).sum())
        return count + (int(self.planes[level][byte]) >> (8 - place % 8)).bit_count() if place % 8 else count

    def access(self, place: int) -> int:
        """The id at ``place``."""
        value = 0
        for level, plane in enumerate(self.planes):
            high = int(plane[place // 8]) >> (7 - place % 8) & 1
            ones = self._ones_before(level, place)
            place = self.zeros[level] + ones if high else place - ones
            value = value * 2 + high
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` stand below the last plane."""
        if token >> len(self.planes):
            return 0, 0
        first = 0
        for level in range(len(self.planes)):
            a, b = self._ones_before(level, first), self._ones_before(level, end)
            high = token >> (len(self.planes) - 1 - level) & 1
            first, end = (self.zeros[level] + a, self.zeros[level] + b) if high else (first - a, end - b)
        return first, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before place ``end``, by default in the whole shard."""
        first, last = self._range(token, self.length if end is None else end)
        return last - first

    def select(self, token: int, k: int) -> int:
        """The place of occurrence ``k`` of ``token``, from 0; -1 if there are not as many."""
        first, last = self._range(token, self.length)
        if not 0 <= k < last - first:
            return -1
        place = first + k
        for level in range(len(self.planes) - 1, -1, -1):
            high = token >> (len(self.planes) - 1 - level) & 1
            wanted = place - self.zeros[level] if high else place
            place = self._select_bit(level, high, wanted)
        return place

    def _select_bit(self, level: int, high: int, k: int) -> int:
        ones = self.ones[level]
        before = ones if high else np.arange(len(ones)) * 8 * BLOCK_BYTES - ones
        block = int(np.searchsorted(before[:-1], k, "right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK_BYTES : (block + 1) * BLOCK_BYTES])
        return block * 8 * BLOCK_BYTES + int(np.flatnonzero(bits == high)[k - int(before[block])])

    def row(self) -> dict[str, object]:
        return {"length": self.length, "planes": [p.tobytes() for p in self.planes], "ones": [c.astype("<i8").tobytes() for c in self.ones]}

    @classmethod
    def read(cls, length: int, planes: list[bytes], ones: list[bytes]) -> WaveletMatrix:
        return cls(length, [np.frombuffer(p, np.uint8) for p in planes], [np.frombuffer(c, "<i8") for c in ones])


def write_store(
    docs: DataFrame, path: str, end: int = 2, tokenizer: str | None = None, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode all documents and write their ids in ascending order of ``key`` to a new store.

    Each text's ids are followed by ``end``; a null or empty text has the end id alone. Rows
    with equal keys stand side by side in the order of their texts, null keys come first. A shard
    ends at the first document end after ``SHARD_TOKENS`` ids. Other columns are left out.
    """
    vocabulary = tokenizer or tokenizer_path(TOKENIZER_FILE)
    ship_package(docs.sparkSession)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, shard = TaskContext.get().partitionId(), 0
        keys: list[pa.Array] = []
        ids: list[np.ndarray] = []
        counts: list[np.ndarray] = []

        def row() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(ids))
            lengths = np.concatenate(counts)
            all_keys = pa.concat_arrays(keys)
            row = {"run": run, "shard": shard, **matrix.row()}
            columns = [pa.array([value]) for value in row.values()]
            columns.append(pa.ListArray.from_arrays(pa.array([0, len(all_keys)], pa.int32()), all_keys))
            columns.append(pa.ListArray.from_arrays(pa.array([0, len(lengths)], pa.int32()), pa.array(lengths)))
            return pa.RecordBatch.from_arrays(columns, names=[*row, "keys", "doc_tokens"])

        for some, tokens, offsets in encoded_runs(library_encoder(vocabulary), batches, end):
            keys.append(some)
            ids.append(tokens)
            counts.append(np.diff(offsets))
            if sum(map(len, ids)) >= SHARD_TOKENS:
                yield row()
                keys, ids, counts, shard = [], [], [], shard + 1
        if keys:
            yield row()

    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(
        shards,
        f"run long, shard long, length long, planes array<binary>, ones array<binary>, keys array<{kind}>, doc_tokens array<long>",
    ).write.option("compression", "zstd").parquet(path)


def read_store(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """All documents of a store: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    ship_package(spark)
    shards = spark.read.parquet(path)
    kind = shards.schema["keys"].dataType.elementType.simpleString()
    placed = add_base(shards, ["run", "shard"], "length", "base")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                base, length, planes, ones = (batch.column(k)[i].as_py() for k in range(4))
                ids = WaveletMatrix.read(length, planes, ones).ids()
                counts = batch.column(5)[i].values.to_numpy()
                offsets = np.concatenate(([0], np.cumsum(counts)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(4)[i].values, pa.array(base + offsets[:-1]), pa.array(counts), binary_rows(ids, offsets)],
                    names=["key", "start", "n_tokens", "ids"],
                )

    return placed.select("base", "length", "planes", "ones", "keys", "doc_tokens").mapInArrow(
        documents, f"key {kind}, start long, n_tokens long, ids binary"
    ).withColumnRenamed("key", key)


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every place of one id in a store, looked up in the bit-planes: column ``place``, from 0 over all documents."""
    ship_package(spark)
    placed = add_base(spark.read.parquet(path), ["run", "shard"], "length", "base")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                base, *stored = (batch.column(k)[i].as_py() for k in range(4))
                matrix = WaveletMatrix.read(*stored)
                found = [base + matrix.select(token, k) for k in range(matrix.rank(token))]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["place"])

    return placed.select("base", "length", "planes", "ones").mapInArrow(places, "place long")
