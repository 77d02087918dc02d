"""Packing documents into training sequences of one length: concatenate and cut.

The first pass encodes each document once and writes its ids with its place among
the ids of its task. Prefix sums over the tasks' totals then give every document a
global offset, and the second pass cuts at fixed multiples of the sequence length.
A document that crosses a boundary leaves one piece in each sequence. Only the very last
sequence can be short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.bpe import binary_rows
from candlewick.llm.pieces import library_encoder, tokenizer_path
from candlewick.llm.token_runs import add_base, encoded_runs
from candlewick.session import scratch_path, ship_package

TOKENIZER_FILE = "byte_bpe_50k.json"


def write_ids(docs: DataFrame, path: str, tokenizer: str, end: int, key: str, text: str) -> DataFrame:
    """Encode every document once and write its ids, with its place in its task's run of ids."""
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, place = TaskContext.get().partitionId(), 0
        for keys, ids, offsets in encoded_runs(library_encoder(tokenizer), batches, end):
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(np.full(len(keys), run, np.int64)), pa.array(place + offsets[:-1]),
                 pa.array(np.diff(offsets)), binary_rows(ids, offsets)],
                names=["key", "run", "place", "doc_tokens", "ids"],
            )
            place += len(ids)

    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    encoded = rows.mapInArrow(encode, f"key {kind}, run long, place long, doc_tokens long, ids binary")
    encoded.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(encoded.schema).parquet(path)


def pack(
    docs: DataFrame, width: int = 1024, end: int = 0, tokenizer: str | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pack all documents into sequences of ``width`` ids; one row for each piece of a document.

    Columns: ``key``; ``start``, the document's ids before the piece; ``length``;
    ``doc_tokens``, the document's ids with the end id; ``sequence_id`` and ``offset``, the
    piece's place; ``ids``, little-endian unsigned 32-bit integers. Sequences follow the
    order in which tasks read the documents and have no gaps.

    A null or empty text gives one piece that holds the end id alone. Repeated rows and
    keys are packed as often as they come. An empty table gives no rows. Columns other than
    ``key`` and ``text`` are left out, so their names cannot clash.
    """
    path = tokenizer or tokenizer_path(TOKENIZER_FILE)
    stored = write_ids(docs, scratch_path(docs.sparkSession, "packing"), path, end, key, text)
    placed = add_base(stored, ["run"], "doc_tokens", "base").withColumn("at", F.col("base") + F.col("place"))
    at, total = F.col("at"), F.col("doc_tokens")

    def piece(sequence: F.Column) -> F.Column:
        start = F.greatest(sequence * width - at, F.lit(0))
        length = F.least((sequence + 1) * width - at, total) - start
        return F.struct(
            start.alias("start"), length.alias("length"), sequence.alias("sequence_id"),
            (at + start - sequence * width).alias("offset"),
            F.substring("ids", (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"),
        )

    cuts = F.transform(F.sequence(F.floor(at / width), F.floor((at + total - 1) / width)), piece)
    return placed.select(F.col("key").alias(key), "doc_tokens", F.inline(cuts)).select(
        key, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"
    )
