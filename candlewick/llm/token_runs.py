"""Token ids of whole documents in runs: each task numbers its own ids, and prefix sums make the numbers global.

A task knows only how many ids it has written itself. Adding the totals of all
earlier tasks, one number each, gives every document its place in the whole
corpus without moving or counting any ids again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.pieces import PieceEncoder


def with_end(ids: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end`` behind each row's ids; return all ids and the rows' new offsets."""
    rows = np.arange(len(offsets))
    return np.insert(ids, offsets[1:], end), offsets + rows


def encoded_runs(
    encoder: PieceEncoder, batches: Iterator[pa.RecordBatch], end: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For batches of key and text: the keys of some rows, their ids with the end id, and the rows' offsets."""
    for batch in batches:
        for first, last, ids, offsets in encoder.batches(batch.column(1)):
            yield batch.column(0).slice(first, last - first), *with_end(ids, offsets, end)


def add_base(runs: DataFrame, order: list[str], count: str, base: str) -> DataFrame:
    """Add, as column ``base``, the sum of ``count`` over all runs that come earlier by ``order``.

    ``order`` names a run, of which there is one for each task or shard. Their
    totals are a few bytes each, so they are summed in one place and broadcast:
    a million runs take about 24 MB.
    """
    totals = runs.groupBy(*order).agg(F.sum(count).alias("run_total"))
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(*order, F.coalesce(F.sum("run_total").over(before), F.lit(0)).alias(base))
    return runs.join(F.broadcast(bases), order)
