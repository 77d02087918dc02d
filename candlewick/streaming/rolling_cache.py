"""Per-symbol cache of the newest hour bars, kept current from the topic stream.

The cache holds, per symbol, at most ``size`` bars with distinct datetimes:
the newest ones. A bar whose datetime the cache holds is ignored; a late bar
enters only if it is among the newest ``size``. Whenever a symbol's cache
changes, its full window is emitted.

The caches are Spark's keyed streaming state, saved with the query's checkpoint: a micro-batch
reads and writes those of its own symbols only, and a restart goes on where the query stopped. A symbol's
messages pass through its task in batches, of which the newest ``size`` hours are held at a time, so a symbol that is
resent every minute needs no more memory than another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candlewick.functions import envelopes as env
from candlewick.functions.parsing import MEASURES
from candlewick.operators import messages

CACHE_COLUMNS = ("symbol", "datetime", *MEASURES, "slot")
CACHE_SCHEMA = (
    "symbol string, datetime timestamp, open double, high double, low double, "
    "close double, volume double, slot int"
)
# Hours in microseconds since 1970, and the measures of all bars one after the other.
STATE_SCHEMA = "hours array<long>, measures array<double>"


@dataclass(frozen=True)
class CacheTargets:
    windows: str
    checkpoint: str


def keep_newest(size: int):
    """The update of one symbol's cache: new bars in, the full window out if it changed."""

    def update(key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held: dict[int, tuple[float, ...]] = {}
        if state.exists:
            hours, measures = state.get
            held = {hour: tuple(measures[i * len(MEASURES) : (i + 1) * len(MEASURES)]) for i, hour in enumerate(hours)}
        arrived: dict[int, tuple[tuple[int, ...], tuple[float, ...]]] = {}
        for frame in frames:
            frame = frame.sort_values(list(messages.ARRIVAL_ORDER)).drop_duplicates("hour")
            frame = frame[~frame["hour"].isin(held.keys())].nlargest(size, "hour")
            for row in frame.itertuples():
                bar = (row.partition, row.offset, row.position), tuple(getattr(row, m) for m in MEASURES)
                arrived[row.hour] = min(arrived.get(row.hour, bar), bar)
            arrived = dict(sorted(arrived.items())[-size:])
        both = held | {hour: measures for hour, (_, measures) in arrived.items()}
        newest = dict(sorted(both.items())[-size:])
        if newest.keys() - held.keys():
            state.update((list(newest), [x for measures in newest.values() for x in measures]))
            window = pd.DataFrame(list(newest.values()), columns=list(MEASURES))
            window.insert(0, "datetime", pd.to_datetime(list(newest), unit="us"))
            window.insert(0, "symbol", key[0])
            yield window.assign(slot=range(1, len(newest) + 1))

    return update


def changed_windows(records: DataFrame, default_symbol: str | None, size: int = 24) -> DataFrame:
    """A stream of the full windows of all caches that a micro-batch changes."""
    bars = messages.branch_bars(records, env.HOUR, default_symbol)
    timed = bars.select("symbol", F.unix_micros("datetime").alias("hour"), *messages.ARRIVAL_ORDER, *MEASURES)
    return timed.groupBy("symbol").applyInPandasWithState(keep_newest(size), CACHE_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def start_rolling_cache(
    records: DataFrame,
    targets: CacheTargets,
    default_symbol: str | None = None,
    size: int = 24,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the rolling-cache query over a streaming DataFrame of topic records."""

    def write(windows: DataFrame, batch_id: int) -> None:
        windows.write.mode("overwrite").parquet(f"{targets.windows}/batch_id={batch_id}")

    writer = changed_windows(records, default_symbol, size).writeStream.outputMode("update").foreachBatch(write)
    return writer.option("checkpointLocation", targets.checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def emitted_windows(spark: SparkSession, targets: CacheTargets) -> DataFrame:
    """Every window emitted so far, with the micro-batch that emitted it."""
    return spark.read.schema(f"{CACHE_SCHEMA}, batch_id int").parquet(targets.windows)


def current_cache(spark: SparkSession, targets: CacheTargets) -> DataFrame:
    """Each symbol's newest window: one row per cached bar with its slot."""
    emitted = emitted_windows(spark, targets)
    last = emitted.groupBy("symbol").agg(F.max("batch_id").alias("batch_id"))
    return emitted.join(last, ["symbol", "batch_id"], "left_semi").select(*CACHE_COLUMNS)
