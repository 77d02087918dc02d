"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(key: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: its key's checksum leaves 2 when divided by 4; null keys are not."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int, key: str = "doc_id") -> DataFrame:
    """At most ``most`` documents with a known label outside the held-out fold: ``key``, ``text`` and ``label``.

    The labels are chosen first, by a hash of their key, so the choice is the same in every run. They are
    at most ``most`` numbers and flags, which are broadcast to where the texts are read. A key with
    several labels counts with its largest.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull() & ~held_out(key))
    chosen = known.groupBy(key).agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64(key), key).limit(most)
    return docs.select(key, "text").join(F.broadcast(chosen), key).select(key, "text", "label")
