"""Jobs over the bar topic read in batch: decoding, routing, monitoring, train bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import envelopes as env
from candlewick.functions.parsing import MEASURES
from candlewick.operators import cleaning, messages, samples
from candlewick.plans import bars
from candlewick.session import scratch_path, use_utc
from candlewick.sources import store as sink
from candlewick.sources.tables import read_table
from candlewick.sources.topic import BAR_TOPIC, publish

# Messages published without a key belong to this symbol.
DEFAULT_SYMBOL = "VELQ"


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(use_utc(spark), tables_dir, "topic_records")


def decode_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages decoded to their format tag and raw bars, one row per bar."""
    return messages.decode(topic_records(spark, tables_dir)).select(
        "partition", "offset", "position", "format", "symbol", *env.RAW_BAR_FIELDS
    )


def route_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's branch (hour, train or reject) and the reason for a reject."""
    return messages.route(topic_records(spark, tables_dir)).select(
        "partition", "offset", "branch", "reason"
    )


def route_and_keep_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's branch, after writing the rejects with their raw values to a folder of this run."""
    sink.append_rows(topic_rejects(spark, tables_dir), f"{scratch_path(spark, 'routing')}/rejects")
    return route_messages(spark, tables_dir)


def topic_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages with their raw values, for inspection."""
    return messages.rejects(topic_records(spark, tables_dir))


def topic_partition_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.partition_report(topic_records(spark, tables_dir))


def train_message_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, valid bars of the train branch, one per symbol and hour, earliest arrival winning."""
    return messages.first_bars(topic_records(spark, tables_dir), env.TRAIN, DEFAULT_SYMBOL)


def history_training_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled 24-bar training and validation samples from train messages, per symbol."""
    train_bars = cleaning.finite_bars(train_message_bars(spark, tables_dir))
    return samples.split_scaled_samples(train_bars, MEASURES, 24, "close")


def history_training_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training ranges the samples of :func:`history_training_samples` were scaled with."""
    from candlewick.operators import series

    train_bars = cleaning.finite_bars(train_message_bars(spark, tables_dir))
    return samples.training_ranges(series.holdout_split(train_bars))


def encode_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean bars as hour messages to a topic folder of this run, and decode them as a consumer reads them."""
    path = scratch_path(spark, "hour-topic")
    publish(messages.hour_messages(bars.clean_bars(spark, tables_dir)), path)
    msgs = spark.read.parquet(path)
    as_records = msgs.select(
        "key",
        "value",
        F.lit(BAR_TOPIC).alias("topic"),
        F.lit(0).alias("partition"),
        F.lit(0).cast("bigint").alias("offset"),
    )
    decoded = messages.decode(as_records)
    typed = cleaning.type_bars(decoded, keep=("format",))
    return typed.select("symbol", "datetime", "format", *MEASURES)


def hour_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key/value messages of :func:`encode_envelopes`, ready for a topic or folder sink."""
    return messages.hour_messages(bars.clean_bars(spark, tables_dir)).select("key", "value")


def history_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the initial training set to a folder of this run and return its samples as read back."""
    path = scratch_path(use_utc(spark), "training-set")
    write_history_training_set(spark, tables_dir, path)
    return spark.read.parquet(f"{path}/samples")


def write_history_training_set(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the initial training set: samples, the ranges they were scaled with, and rejects.

    ``samples/`` holds the scaled windows per symbol and split, ``ranges/`` each
    symbol's training minimum and maximum per feature (needed to scale new bars
    and to return forecasts to price units), and ``rejects/`` the records that
    could not be decoded or carry another format, with their raw values. The
    folders must not exist yet: nothing already at ``path`` is replaced.
    """
    history_training_samples(spark, tables_dir).write.mode("errorifexists").parquet(f"{path}/samples")
    history_training_ranges(spark, tables_dir).write.mode("errorifexists").parquet(f"{path}/ranges")
    topic_rejects(spark, tables_dir).write.mode("errorifexists").parquet(f"{path}/rejects")
