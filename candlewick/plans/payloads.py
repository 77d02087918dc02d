"""Jobs over landed provider payloads (intraday and daily) and saved bar caches.

Payload bodies are parsed once per row; flattening explodes the parsed series,
and choosing or ordering entries uses array functions inside the row, so
nothing here shuffles until bars are de-duplicated across payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.json_text import json_object
from candlewick.functions import envelopes as env
from candlewick.functions import payloads as pl
from candlewick.functions.parsing import MEASURES, all_finite, parse_bar_datetime, parse_date, parse_measure
from candlewick.operators import aggregates, cleaning, features, store
from candlewick.operators.features import scaled
from candlewick.plans import bars
from candlewick.session import scratch_path, use_utc
from candlewick.sources import store as sink
from candlewick.sources.tables import read_table
from candlewick.sources.topic import publish

# Bars are published and stored for quotes in this market only.
HOME_MARKET = "USD"
PAYLOAD_ORDER = ("fetched_at", "payload_id", "position")
DAILY_VALUES = ("open", "high", "low", "close", "volume", "cap")


def quote_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(use_utc(spark), tables_dir, "quote_payloads")


def _with_entries(payloads: DataFrame) -> DataFrame:
    return payloads.select(
        "payload_id", "symbol", "market", "fetched_at", pl.intraday_entries(F.col("body")).alias("entries")
    )


def _entry_columns(e: str = "e") -> list:
    return [F.col(f"{e}.datetime").alias("datetime"), *[F.col(f"{e}.{m}").alias(m) for m in MEASURES]]


def intraday_payload_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw bar per intraday series entry, field-name prefixes removed, any market."""
    entries = _with_entries(quote_payloads(spark, tables_dir))
    return entries.select("payload_id", "symbol", F.explode("entries").alias("e")).select(
        "payload_id", "symbol", *_entry_columns()
    )


def _second_latest(entries: DataFrame) -> DataFrame:
    """The entry second in time order from the newest, for payloads with two or more."""
    newest_first = F.sort_array(F.col("entries"), asc=False)
    return entries.where(F.size("entries") >= 2).select(
        "payload_id", "symbol", F.get(newest_first, 1).alias("e")
    )


def latest_closed_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payload's latest closed bar: the newest entry is the unfinished hour."""
    entries = _with_entries(quote_payloads(spark, tables_dir))
    return _second_latest(entries).select("payload_id", "symbol", *_entry_columns())


def live_bar_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each home-market payload's latest closed bar to a topic folder of this run and return the bars."""
    publish(live_bar_messages(spark, tables_dir), scratch_path(spark, "live-topic"))
    return live_bars(spark, tables_dir)


def live_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest closed bar of each home-market payload, with the format of its message."""
    entries = _with_entries(quote_payloads(spark, tables_dir).where(F.col("market") == HOME_MARKET))
    return _second_latest(entries).select(
        "payload_id", "symbol", F.lit(env.HOUR).alias("format"), *_entry_columns()
    )


def live_bar_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key/value messages of :func:`live_bars`, keyed by symbol."""
    rows = live_bars(spark, tables_dir)
    data = F.struct(*[F.col(f) for f in env.RAW_BAR_FIELDS])
    return rows.select(
        "payload_id",
        env.encode_key(F.col("symbol")).alias("key"),
        env.encode_value(F.col("format"), data).alias("value"),
    )


def history_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each home-market payload's history as one train message to a topic folder of this run.

    Returns the messages' bars in time order.
    """
    publish(history_messages(spark, tables_dir), scratch_path(spark, "history-topic"))
    entries = _with_entries(quote_payloads(spark, tables_dir).where(F.col("market") == HOME_MARKET))
    ordered = entries.where(F.size("entries") > 0).select(
        "payload_id", "symbol", F.sort_array("entries").alias("entries")
    )
    return ordered.select(
        "payload_id", "symbol", F.posexplode("entries").alias("position", "e")
    ).select("payload_id", "symbol", "position", *_entry_columns())


def history_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key/value train messages of :func:`history_publish`, one per payload."""
    entries = _with_entries(quote_payloads(spark, tables_dir).where(F.col("market") == HOME_MARKET))
    data = F.transform(
        F.sort_array("entries"), lambda e: F.struct(*[e[f].alias(f) for f in env.RAW_BAR_FIELDS])
    )
    return entries.where(F.size("entries") > 0).select(
        "payload_id",
        env.encode_key(F.col("symbol")).alias("key"),
        env.encode_value(F.lit(env.TRAIN), data).alias("value"),
    )


def home_raw_bars(payloads: DataFrame) -> DataFrame:
    entries = _with_entries(
        payloads.where((F.col("market") == HOME_MARKET) & F.col("symbol").isNotNull())
    )
    return entries.select(
        "payload_id", "symbol", "fetched_at", F.posexplode("entries").alias("position", "e")
    ).select("payload_id", "symbol", "fetched_at", "position", *_entry_columns())


def intraday_new_bars(payloads: DataFrame, stored: DataFrame) -> DataFrame:
    """Typed, de-duplicated bars of home-market payloads that the bar store lacks."""
    typed = cleaning.type_bars(home_raw_bars(payloads), keep=PAYLOAD_ORDER)
    first = cleaning.first_valid_copy_per_hour(typed, order=PAYLOAD_ORDER)
    return store.absent_from_store(first, stored)


def intraday_payload_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load bars of intraday payloads into a store beside the stored bars and return the appended ones.

    The new store and the payloads that give no bar lie in a folder of this run.
    """
    payloads = quote_payloads(spark, tables_dir)
    stored = read_table(spark, tables_dir, "stored_bars")
    target = scratch_path(spark, "payload-load")
    intraday_new_bars(payloads, stored).select("symbol", "datetime", *MEASURES).write.parquet(f"{target}/bars")
    fresh = spark.read.parquet(f"{target}/bars")
    sink.append_documents(sink.new_doc_ids(store.nest_documents(fresh)), f"{target}/store")
    sink.append_rows(payload_rejects(payloads), f"{target}/rejects")
    return fresh


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Payloads that give no bars to ingest, with the reason."""
    entries = _with_entries(payloads)
    valid_count = F.size(F.filter("entries", cleaning_valid_entry))
    reason = (
        F.when(F.col("market") != HOME_MARKET, F.lit("other_market"))
        .when(F.col("symbol").isNull(), F.lit("no_symbol"))
        .when(F.col("entries").isNull(), F.lit("no_series"))
        .when(F.size("entries") == 0, F.lit("empty_series"))
        .when(valid_count == 0, F.lit("no_valid_bar"))
    )
    return entries.select("payload_id", "symbol", "market", "fetched_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def cleaning_valid_entry(e) -> F.Column:
    """True for a series entry whose datetime and five measures all parse."""
    ok = parse_bar_datetime(e["datetime"]).isNotNull()
    for m in MEASURES:
        ok = ok & parse_measure(e[m]).isNotNull()
    return ok


def intraday_payload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed intraday payloads that give no bar to ingest, with the reason."""
    return payload_rejects(quote_payloads(spark, tables_dir))


def daily_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(use_utc(spark), tables_dir, "daily_payloads")


def _daily_raw(payloads: DataFrame) -> DataFrame:
    return payloads.select(
        "payload_id", "symbol", "fetched_at", F.explode(pl.daily_entries(F.col("body"))).alias("e")
    ).select("payload_id", "symbol", "fetched_at", "e.date", *[f"e.{v}" for v in DAILY_VALUES])


def daily_payload_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw daily bar per entry, with market cap, fields picked by their full labels."""
    return _daily_raw(daily_payloads(spark, tables_dir)).drop("fetched_at")


def daily_bars_from(payloads: DataFrame) -> DataFrame:
    """Typed daily bars, one per symbol and date, the earliest valid fetch winning."""
    raw = _daily_raw(payloads)
    typed = raw.select(
        "payload_id",
        "symbol",
        "fetched_at",
        parse_date(F.col("date")).alias("date"),
        *[parse_measure(F.col(v)).alias(v) for v in DAILY_VALUES],
    )
    ok = F.col("symbol").isNotNull() & F.col("date").isNotNull()
    for v in DAILY_VALUES:
        ok = ok & F.col(v).isNotNull() & ~F.isnan(F.col(v))
    picked = typed.where(ok).groupBy("symbol", "date").agg(
        F.min_by(F.struct(*DAILY_VALUES), F.struct("fetched_at", "payload_id")).alias("_d")
    )
    return picked.select("symbol", "date", *[F.col(f"_d.{v}").alias(v) for v in DAILY_VALUES])


def daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_bars_from(daily_payloads(spark, tables_dir))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily bar's six values packed into one ordered feature array."""
    daily = daily_bars(spark, tables_dir)
    return daily.select("symbol", "date", features.assemble(DAILY_VALUES).alias("features"))


def scale_skip_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven daily columns scaled separately per symbol, rows invalid in any left out.

    The close change is the historical one, (close - previous close) / 100,
    so each symbol's first row is invalid and dropped from output and ranges.
    """
    daily = daily_bars(spark, tables_dir)
    w = Window.partitionBy("symbol").orderBy("date")
    with_change = daily.withColumn(
        "change", (F.col("close") - F.lag("close").over(w)) / 100
    )
    columns = (*DAILY_VALUES, "change")
    kept = with_change.where(all_finite(*columns))
    k = Window.partitionBy("symbol")
    return kept.select(
        "symbol",
        "date",
        *[
            scaled(F.col(c), F.min(c).over(k), F.max(c).over(k)).alias(f"{c}_scaled")
            for c in columns
        ],
    )


def daily_vs_hourly_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider daily bars against day records built from hourly bars, per symbol and day."""
    daily = daily_bars(spark, tables_dir)
    days = aggregates.day_record(bars.clean_bars(spark, tables_dir))
    joined = daily.join(days.withColumnRenamed("close", "h_close").withColumnRenamed("volume", "h_volume"), ["symbol", "date"])
    return joined.select(
        "symbol",
        "date",
        F.col("close").alias("daily_close"),
        F.col("h_close").alias("hourly_close"),
        (F.col("close") - F.col("h_close")).alias("close_diff"),
        F.col("volume").alias("daily_volume"),
        F.col("h_volume").alias("hourly_volume"),
        (F.col("volume") - F.col("h_volume")).alias("volume_diff"),
        "bar_count",
    )


CACHE_SCHEMA = T.StructType(
    [T.StructField("cached_data", T.ArrayType(env.RAW_BAR))]
)


def cache_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(use_utc(spark), tables_dir, "cache_snapshots")


def cached_raw_bars(snapshots: DataFrame) -> DataFrame:
    """Raw bars of saved caches, one row per cached bar with its position."""
    parsed = snapshots.select(
        "snapshot_id", "symbol", "written_at", F.from_json(json_object("body"), CACHE_SCHEMA)["cached_data"].alias("bars")
    )
    return parsed.select(
        "snapshot_id", "symbol", "written_at", F.posexplode("bars").alias("position", "b")
    ).where(F.col("b").isNotNull()).select(
        "snapshot_id", "symbol", "written_at", "position", *[F.col(f"b.{f}").alias(f) for f in env.RAW_BAR_FIELDS]
    )


def cached_bars_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved recent-bar caches as raw bars, one row per cached bar."""
    return cached_raw_bars(cache_snapshots(spark, tables_dir)).select(
        "snapshot_id", "symbol", "position", *env.RAW_BAR_FIELDS
    )
