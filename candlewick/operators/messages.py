"""Decoding, routing and monitoring topic messages.

Every function is a row-local projection or a partial aggregate, so they run
unchanged on a batch read of the topic and inside streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions import envelopes as env
from candlewick.functions.parsing import MEASURES
from candlewick.operators import cleaning

REJECT = "reject"
ARRIVAL_ORDER = ("partition", "offset", "position")


def _decodable(text: Column) -> Column:
    return F.coalesce(text.isNotNull() & env.is_json_object(text), F.lit(False))


def decode(records: DataFrame, default_symbol: str | None = None) -> DataFrame:
    """One row per bar carried by a decodable message.

    Columns: ``topic``, ``partition``, ``offset``, ``position`` (0-based in
    ``data``), ``format`` as written, ``symbol`` (the key; ``default_symbol``
    when the key is null), then the bar's six strings as written.
    """
    text = env.value_text(F.col("value"))
    staged = records.select(
        "topic",
        "partition",
        "offset",
        env.key_symbol(F.col("key"), default_symbol).alias("symbol"),
        text.alias("_text"),
    ).where(_decodable(F.col("_text")))
    parsed = staged.select(
        "topic", "partition", "offset", "symbol", env.envelope(F.col("_text")).alias("_env")
    )
    exploded = parsed.select(
        "topic",
        "partition",
        "offset",
        "symbol",
        F.col("_env.format").alias("format"),
        F.posexplode(env.envelope_bars(F.col("_env.data"))).alias("position", "_bar"),
    ).where(F.col("_bar").isNotNull())
    return exploded.select(
        "topic",
        "partition",
        "offset",
        "position",
        "format",
        "symbol",
        *[F.col(f"_bar.{f}").alias(f) for f in env.RAW_BAR_FIELDS],
    )


def route(records: DataFrame) -> DataFrame:
    """Branch ``hour``, ``train`` or ``reject`` per record, with the reason for a reject."""
    text = env.value_text(F.col("value"))
    staged = records.select(
        "topic", "partition", "offset", "key", "value", text.alias("_text")
    )
    ok = _decodable(F.col("_text"))
    fmt = env.envelope(F.col("_text"))["format"]
    branch = (
        F.when(~ok, F.lit(REJECT))
        .when(fmt == env.HOUR, F.lit(env.HOUR))
        .when(fmt == env.TRAIN, F.lit(env.TRAIN))
        .otherwise(F.lit(REJECT))
    )
    reason = (
        F.when(~ok, F.lit("undecodable"))
        .when(fmt.isNull(), F.lit("no_format"))
        .when(fmt.isin(env.HOUR, env.TRAIN), F.lit(None).cast("string"))
        .otherwise(F.lit("unknown_format"))
    )
    return staged.select(
        "topic", "partition", "offset", "key", "value", branch.alias("branch"), reason.alias("reason")
    )


def rejects(records: DataFrame) -> DataFrame:
    """Rejected records with partition, offset, reason and the raw value for inspection."""
    return route(records).where(F.col("branch") == REJECT).select(
        "topic", "partition", "offset", "reason", "key", "value"
    )


def partition_report(records: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, records per branch, rejects, null keys."""
    routed = route(records)
    return routed.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_if(F.col("branch") == env.HOUR).alias("hour_records"),
        F.count_if(F.col("branch") == env.TRAIN).alias("train_records"),
        F.count_if(F.col("branch") == REJECT).alias("rejects"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
    )


def branch_bars(records: DataFrame, fmt: str, default_symbol: str | None) -> DataFrame:
    """Valid typed bars of one branch with ``partition``, ``offset`` and ``position``."""
    decoded = decode(records, default_symbol).where(F.col("format") == fmt)
    return cleaning.valid_bars(decoded, keep=ARRIVAL_ORDER)


def first_bars(records: DataFrame, fmt: str, default_symbol: str | None) -> DataFrame:
    """One valid bar per ``(symbol, datetime)`` of a branch: the earliest in arrival order."""
    decoded = decode(records, default_symbol).where(F.col("format") == fmt)
    typed = cleaning.type_bars(decoded, keep=ARRIVAL_ORDER)
    return cleaning.first_valid_copy_per_hour(typed, order=ARRIVAL_ORDER)


def hour_messages(bars: DataFrame) -> DataFrame:
    """Clean bars as ``hour`` messages keyed by symbol, one per bar."""
    data = F.struct(
        *[env.number_text(F.col(m)).alias(m) for m in MEASURES],
        env.datetime_text(F.col("datetime")).alias("datetime"),
    )
    return bars.select(
        "symbol",
        "datetime",
        env.encode_key(F.col("symbol")).alias("key"),
        env.encode_value(F.lit(env.HOUR), data).alias("value"),
    )
