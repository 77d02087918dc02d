"""Token counts by field or section, from one encoding of the whole document.

Encoding sections one by one would count tokens that the whole text does not have,
since a piece may run over a section's end. So each document is encoded once; the
bytes that its tokens span are then joined with the bytes that its parts span, both in
order. A token that crosses a boundary counts for one part by a stated rule, so the
counts of a document's parts add up to its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.packing import TOKENIZER_FILE
from candlewick.llm.pieces import library_encoder, tokenizer_path
from candlewick.session import ship_package


@lru_cache(maxsize=4)
def token_bytes(path: str) -> np.ndarray:
    """How many bytes each token of a byte-level vocabulary stands for."""
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_file(path).get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, number in vocabulary.items():
        lengths[number] = len(token)
    return lengths


def lines(text: str | Column) -> Column:
    """The lines of a text as parts, each with its line feed."""
    return F.split(text, r"(?<=\n)")


def tokens_by_part(
    docs: DataFrame, parts: Column, rule: str = "first", tokenizer: str | None = None, key: str = "doc_id"
) -> DataFrame:
    """Count the tokens of each part of a document; the document is its parts joined without a separator.

    ``parts`` is an array of strings: fields, sections or lines. ``rule`` says which part gets a
    token that crosses a boundary: the part of its ``first`` or of its ``last`` byte. Columns: ``key``,
    ``part`` (from 0), ``n_chars``, ``n_tokens`` and ``doc_tokens``, the tokens of the whole document.

    Null parts are empty and empty parts have no tokens; a document without parts, or with null for
    them, counts as one empty part. Repeated rows give repeated results. Other columns are left out.
    """
    if rule not in ("first", "last"):
        raise ValueError("rule is 'first' or 'last'")
    path = tokenizer or tokenizer_path(TOKENIZER_FILE)
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, encoder = token_bytes(path), library_encoder(path)
        for batch in batches:
            for first, last, ids, offsets in encoder.batches(batch.column(1)):
                part_bytes, part_chars = (batch.column(k).slice(first, last - first) for k in (2, 3))
                per_doc = np.diff(part_bytes.offsets.to_numpy())
                starts = np.concatenate(([0], np.cumsum(part_bytes.flatten().to_numpy())))[:-1]
                ends = np.cumsum(sizes[ids])
                place = ends - sizes[ids] if rule == "first" else ends - 1
                tokens = np.bincount(np.searchsorted(starts, place, "right") - 1, minlength=len(starts))
                first_part = np.cumsum(per_doc) - per_doc
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first).take(pa.array(np.repeat(np.arange(last - first), per_doc))),
                        pa.array(np.arange(len(starts)) - np.repeat(first_part, per_doc)),
                        part_chars.flatten().cast(pa.int64()),
                        pa.array(tokens.astype(np.int64)),
                        pa.array(np.repeat(np.diff(offsets), per_doc)),
                    ],
                    names=["key", "part", "n_chars", "n_tokens", "doc_tokens"],
                )

    whole = F.when(F.size(parts) > 0, F.transform(parts, lambda x: F.coalesce(x.cast("string"), F.lit("")))).otherwise(F.array(F.lit("")))
    rows = docs.select(docs[key].alias("key"), whole.alias("parts")).select(
        "key",
        F.array_join("parts", "").alias("text"),
        F.transform("parts", F.octet_length).alias("bytes"),
        F.transform("parts", F.char_length).alias("chars"),
    )
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"key {kind}, part long, n_chars long, n_tokens long, doc_tokens long").withColumnRenamed("key", key)
