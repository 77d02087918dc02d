"""The bar store and the prediction store as tables.

A stored bar is a document ``symbol, date, time, OHLCV`` with ``date`` as
``yyyy-MM-dd`` and ``time`` as ``HH:mm:ss`` (UTC). Bars are added only if their
``(symbol, date, time)`` is absent: a corrected value never replaces a stored
one. Over sets this is a left anti-join, after de-duplicating the incoming
bars so that the first copy wins within the batch too.

Scale: the anti-join shuffles both sides on ``(symbol, date, time)``, a key
with no hot values once bars are de-duplicated. With the store partitioned by
``date``, Spark prunes stored partitions to the incoming dates, and adaptive
execution turns the join into a broadcast only when the incoming side measures
small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.parsing import MEASURES

DOCUMENT_KEYS = ("symbol", "date", "time")
PREDICTION_FIELDS = ("symbol", "date", "time", "predicted_close", "model_name", "version")


def date_text(ts) -> F.Column:
    return F.date_format(ts, "yyyy-MM-dd")


def time_text(ts) -> F.Column:
    return F.date_format(ts, "HH:mm:ss")


def document_datetime(date: F.Column, time: F.Column) -> F.Column:
    """A stored ``date`` and ``time`` read back as a UTC timestamp."""
    return F.try_to_timestamp(F.concat_ws(" ", date, time), F.lit("yyyy-MM-dd HH:mm:ss"))


def nest_documents(bars: DataFrame) -> DataFrame:
    """Flat bars as documents: ``symbol, date, time, OHLCV``."""
    return bars.select(
        "symbol",
        date_text(F.col("datetime")).alias("date"),
        time_text(F.col("datetime")).alias("time"),
        F.struct(*[F.col(m).cast("double").alias(m) for m in MEASURES]).alias("OHLCV"),
    )


def unnest_documents(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Documents back to flat bars; ``date`` and ``time`` become ``datetime``."""
    return docs.select(
        *keep,
        "symbol",
        document_datetime(F.col("date"), F.col("time")).alias("datetime"),
        *[F.col(f"OHLCV.{m}").alias(m) for m in MEASURES],
    )


def flat_documents(docs: DataFrame) -> DataFrame:
    """Documents with the OHLCV fields as columns, nulls kept."""
    return docs.select(
        "doc_id", "symbol", "date", "time", *[F.col(f"OHLCV.{m}").alias(m) for m in MEASURES]
    )


def absent_from_store(bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Bars whose ``(symbol, date, time)`` no stored document has; symbols compare exactly."""
    keyed = bars.select(
        "*",
        date_text(F.col("datetime")).alias("_date"),
        time_text(F.col("datetime")).alias("_time"),
    )
    stored_keys = stored.select(
        F.col("symbol").alias("_s"), F.col("date").alias("_d"), F.col("time").alias("_t")
    )
    cond = (
        (keyed["symbol"] == stored_keys["_s"])
        & (keyed["_date"] == stored_keys["_d"])
        & (keyed["_time"] == stored_keys["_t"])
    )
    return keyed.join(stored_keys, cond, "left_anti").drop("_date", "_time")


def on_dates_of(stored: DataFrame, bars: DataFrame) -> DataFrame:
    """The stored documents on the UTC dates the given bars fall on.

    The distinct dates of a batch are few (bounded by the calendar, not by the
    data), so they are gathered and applied as a literal filter: on a store
    partitioned by ``date`` only those partitions are listed and read.
    """
    dates = [r[0] for r in bars.select(date_text(F.col("datetime"))).distinct().collect()]
    return stored.where(F.col("date").isin(dates))


def documents_for_symbol(stored: DataFrame, symbol: str) -> DataFrame:
    """All documents of one symbol, compared exactly; the filter reaches the Parquet scan."""
    return flat_documents(stored.where(F.col("symbol") == F.lit(symbol)))


def documents_for_symbol_day(stored: DataFrame, symbol: str, date: str) -> DataFrame:
    """Documents of one symbol on one date string."""
    return flat_documents(
        stored.where((F.col("symbol") == F.lit(symbol)) & (F.col("date") == F.lit(date)))
    )


def documents_on_latest_day(stored: DataFrame, symbol: str) -> DataFrame:
    """Documents of one symbol on its greatest stored date string."""
    mine = stored.where(F.col("symbol") == F.lit(symbol))
    latest = mine.groupBy("symbol").agg(F.max("date").alias("date"))
    return flat_documents(mine.join(latest, ["symbol", "date"], "left_semi"))


def duplicate_documents(stored: DataFrame) -> DataFrame:
    """Keys held by two or more documents, as racing writers left them."""
    per_key = stored.groupBy(*DOCUMENT_KEYS).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_distinct(F.col("OHLCV.close")).alias("n_close_values"),
        F.min("doc_id").alias("first_doc_id"),
    )
    return per_key.where(F.col("n_docs") >= 2)


def first_documents(stored: DataFrame) -> DataFrame:
    """One document per key: the smallest ``doc_id``, the earliest written."""
    picked = stored.groupBy(*DOCUMENT_KEYS).agg(
        F.min_by(F.struct("doc_id", "OHLCV"), "doc_id").alias("_d")
    )
    return picked.select(*DOCUMENT_KEYS, F.col("_d.doc_id").alias("doc_id"), F.col("_d.OHLCV").alias("OHLCV"))


def distinct_predictions(predictions: DataFrame) -> DataFrame:
    """One row per distinct prediction record, with the smallest ``doc_id`` among its copies.

    Grouping treats null as equal to null and NaN as equal to NaN, which is the
    whole-record match an insert-if-absent store applies.
    """
    return predictions.groupBy(*PREDICTION_FIELDS).agg(F.min("doc_id").alias("doc_id"))


def absent_predictions(predictions: DataFrame, stored: DataFrame) -> DataFrame:
    """Prediction records no stored record equals in all six fields (null-safe)."""
    cond = None
    for c in PREDICTION_FIELDS:
        term = predictions[c].eqNullSafe(stored[c])
        cond = term if cond is None else cond & term
    return predictions.join(stored.select(*PREDICTION_FIELDS), cond, "left_anti")


def as_predictions(made: DataFrame) -> DataFrame:
    """Forecasts as rows of the prediction """
    return made.select(
        "symbol", date_text(F.col("datetime")).alias("date"), time_text(F.col("datetime")).alias("time"), "predicted_close", "model_name", "version"
    )


def missing_forecasts(made: DataFrame, stored: DataFrame) -> DataFrame:
    """Forecasts for which the store has no finite one of the same hour, model and version."""
    key = ["symbol", "date", "time", "model_name", "version"]
    finite = F.col("predicted_close").isNotNull() & ~F.isnan("predicted_close") & (F.abs("predicted_close") < float("inf"))
    return as_predictions(made).join(stored.where(finite).select(*key), key, "left_anti").select(*PREDICTION_FIELDS)
