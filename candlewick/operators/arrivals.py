"""Samples as they could be known when bars arrived.

Windows cut from a finished series hold bars that arrived late, which no live forecaster had. Here a
symbol's bars are taken in the order of their arrival.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.parsing import MEASURES

HOUR_MICROS = 3_600_000_000


def newest_arrived(arrived: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
    """For each place, those of the ``n`` last bars up to it that had arrived when its own bar did, in time order.

    ``arrived`` has the rank of arrival of each bar, bars in time order. Every place must have that many. Most lie close before it, so the
    search starts with ``2 * n`` bars and doubles for the places that need more.
    """
    found, left, reach = np.empty((len(places), n), np.int64), np.arange(len(places)), 2 * n
    while len(left):
        at = places[left, None] - np.arange(reach)
        known = (at >= 0) & (arrived[at.clip(0)] <= arrived[places[left], None])
        rank = known.cumsum(axis=1)
        whole = rank[:, -1] >= n
        taken = at[whole][known[whole] & (rank[whole] <= n)].reshape(-1, n)
        found[left[whole]] = taken[:, ::-1]
        left, reach = left[~whole], 2 * reach
    return found


def samples_as_known(rows: DataFrame, order: Sequence[str], time_step: int = 24) -> DataFrame:
    """A sample for every bar that is newer than all earlier arrivals, labelled with the close one hour later.

    ``rows`` are valid bars with repeats, ``order`` the columns that tell which arrived first, a time first of all. A bar counts once, as its
    first arrival. ``x`` holds the ``time_step`` newest bars that had arrived by then, oldest first, and ``known_at`` is when the last of them
    did. A bar without one exactly an hour later gives no sample. Repeats collapse before the shuffle, so a symbol
    has one row an hour at most in its task.
    """
    # The smallest of these is the first arrival together with its bar, so both shuffles carry its order columns once.
    first = rows.groupBy("symbol", "datetime").agg(F.min(F.struct(*order, *MEASURES)).alias("first")).select("symbol", "datetime", "first.*")
    # Arrivals are numbered here, so that tasks need not compare their order columns.
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(*order, "datetime"))
    ranked = first.withColumn("rank", rank).select(
        "symbol", F.unix_micros("datetime").alias("hour"), F.unix_micros(F.col(order[0]).cast("timestamp")).alias("known_at"), *MEASURES, "rank"
    )

    def cut(series: pa.Table) -> pa.Table:
        series = series.sort_by("hour")
        hours, rank, known_at = (series[c].to_numpy() for c in ("hour", "rank", "known_at"))
        values = np.column_stack([series[m].to_numpy() for m in MEASURES])
        by_arrival = np.argsort(rank)
        # In order of arrival, a bar leads if no earlier arrival is newer; places in time order serve as times.
        leads = by_arrival[np.maximum.accumulate(by_arrival) == by_arrival]
        following = np.searchsorted(hours, hours + HOUR_MICROS)
        places = leads[(rank[leads] >= time_step) & (hours[following[leads].clip(max=len(hours) - 1)] == hours[leads] + HOUR_MICROS)]
        after, window = following[places], newest_arrived(rank, places, time_step)
        bars = pa.ListArray.from_arrays(np.arange(0, window.size * len(MEASURES) + 1, len(MEASURES), dtype=np.int32), values[window].ravel())
        x = pa.ListArray.from_arrays(np.arange(0, window.size + 1, time_step, dtype=np.int32), bars)
        columns = [series["symbol"].take(pa.array(places)), pa.array(hours[after]), pa.array(known_at[places]), x, pa.array(values[after, MEASURES.index("close")])]
        return pa.table(columns, names=["symbol", "hour", "known_at", "x", "label"])

    made = ranked.groupBy("symbol").applyInArrow(cut, "symbol string, hour long, known_at long, x array<array<double>>, label double")
    return made.select("symbol", F.timestamp_micros("hour").alias("datetime"), F.timestamp_micros("known_at").alias("known_at"), "x", "label")
