"""Rebuilding the bar store from itself and every feed still at hand.

After gaps or racing writers the store lacks hours and holds others twice. What it holds whole
stays; the feeds fill the rest. All candidates for an hour meet in one aggregate, whose partial phase
collapses resent bars before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.parsing import MEASURES
from candlewick.operators import cleaning, messages, store
from candlewick.plans import payloads
from candlewick.plans.topic import DEFAULT_SYMBOL
from candlewick.session import scratch_path, use_utc
from candlewick.sources import store as sink
from candlewick.sources.tables import read_table

# The order in which feeds win when their bars of an hour arrived together.
FEEDS = ("landed", "payload", "topic", "cache")


def feed_bars(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Valid typed bars of every feed with the time they ``arrived``."""
    records = read_table(spark, tables_dir, "topic_records")
    place = ["topic", "partition", "offset"]
    decoded = messages.decode(records, DEFAULT_SYMBOL).where(F.col("format").isin("hour", "train"))
    raw = {
        "landed": (read_table(spark, tables_dir, "bar_records"), "received_at"),
        "payload": (payloads.home_raw_bars(payloads.quote_payloads(spark, tables_dir)), "fetched_at"),
        "topic": (decoded.join(records.select(*place, "timestamp").distinct(), place), "timestamp"),
        "cache": (payloads.cached_raw_bars(payloads.cache_snapshots(spark, tables_dir)), "written_at"),
    }
    return {
        feed: cleaning.valid_bars(rows, keep=(arrival,)).withColumn("arrived", F.col(arrival).cast("timestamp")).drop(arrival)
        for feed, (rows, arrival) in raw.items()
    }


def complete_bars(spark: SparkSession, tables_dir: str, feeds: Sequence[str] = FEEDS) -> DataFrame:
    """One bar for each symbol and hour, from the store and the given feeds, with its ``source``.

    A whole stored document comes first, the smallest ``doc_id`` of its hour. Other hours take the bar that arrived
    first, at least an hour after it began.
    """
    use_utc(spark)
    whole = read_table(spark, tables_dir, "stored_bars")
    for m in MEASURES:
        whole = whole.where(F.col(f"OHLCV.{m}").isNotNull() & ~F.isnan(f"OHLCV.{m}"))
    kept = store.unnest_documents(store.first_documents(whole))
    values = [F.col(m) for m in MEASURES]
    rows = kept.select("symbol", "datetime", F.struct(F.lit(0).alias("rank"), F.lit(None).cast("timestamp").alias("arrived"), F.lit(0).alias("feed"), *values).alias("bar"))
    for number, (feed, bars) in enumerate(feed_bars(spark, tables_dir).items(), 1):
        if feed not in feeds:
            continue
        complete = bars.where(F.col("arrived") >= F.col("datetime") + F.expr("INTERVAL 1 HOUR"))
        rows = rows.union(complete.select("symbol", "datetime", F.struct(F.lit(1).alias("rank"), "arrived", F.lit(number).alias("feed"), *values).alias("bar")))
    first = rows.groupBy("symbol", "datetime").agg(F.min("bar").alias("bar"))
    source = F.array(*map(F.lit, ("store", *FEEDS)))[F.col("bar.feed")]
    return first.select("symbol", "datetime", *[f"bar.{m}" for m in MEASURES], source.alias("source"))


def rebuild_bar_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a complete bar store without duplicates and return its bars with their ``source``.

    The new store is written to a folder of this run, so the old one stays as it is.
    """
    target = scratch_path(spark, "rebuilt-store")
    complete_bars(spark, tables_dir).write.parquet(f"{target}/bars")
    rebuilt = spark.read.parquet(f"{target}/bars")
    sink.append_documents(sink.new_doc_ids(store.nest_documents(rebuilt.drop("source"))), f"{target}/store")
    return rebuilt
