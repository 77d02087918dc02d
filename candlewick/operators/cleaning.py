"""Typing, validating and de-duplicating raw bars.

Raw bars arrive from landed files, quote payloads, topic messages and cache
snapshots with the same six strings. :func:`type_bars` types them once and
names the first field that fails; :func:`first_copy_per_hour` keeps one bar per
``(symbol, datetime)``, the valid copy with the smallest arrival order.

Scale: the de-duplication is a hash aggregate whose ``min_by`` has a partial
(map-side) phase, so resends of a hot symbol collapse before the shuffle and
the exchange carries at most one row per key per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.parsing import MEASURES, all_finite, parse_bar_datetime, parse_measure

BAR_COLUMNS = ("symbol", "datetime", *MEASURES)


def type_bars(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type the six raw strings and name the first invalid field.

    Returns ``symbol``, ``datetime`` (timestamp), the five measures (double),
    the ``keep`` columns, and ``invalid_field``: null for a valid bar, else the
    first of ``symbol``, ``datetime``, ``open`` ... ``volume`` that failed.
    """
    typed = raw.select(
        *[F.col(k) for k in keep],
        F.col("symbol"),
        parse_bar_datetime("datetime").alias("datetime"),
        *[parse_measure(m).alias(m) for m in MEASURES],
    )
    reason: Column = F.lit(None).cast("string")
    for field in reversed(BAR_COLUMNS):
        reason = F.when(F.col(field).isNull(), F.lit(field)).otherwise(reason)
    return typed.withColumn("invalid_field", reason)


def valid_bars(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed bars that passed every check, with the ``keep`` columns."""
    return type_bars(raw, keep).where(F.col("invalid_field").isNull()).drop("invalid_field")


def quarantine(raw: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Invalid raw rows with the ``keep`` columns, the failing field and its raw text."""
    raw_names = [f"raw_{c}" for c in BAR_COLUMNS]
    staged = raw.select(
        *[F.col(k) for k in keep],
        *[F.col(c).alias(f"raw_{c}") for c in BAR_COLUMNS],
        *[F.col(c) for c in BAR_COLUMNS],
    )
    typed = type_bars(staged, keep=[*keep, *raw_names])
    raw_value = F.lit(None).cast("string")
    for c in BAR_COLUMNS:
        raw_value = F.when(F.col("invalid_field") == c, F.col(f"raw_{c}")).otherwise(raw_value)
    return typed.where(F.col("invalid_field").isNotNull()).select(
        *[F.col(k) for k in keep],
        F.col("invalid_field").alias("failing_field"),
        raw_value.alias("raw_value"),
        F.concat(F.lit("invalid "), F.col("invalid_field")).alias("reason"),
    )


def first_copy_per_hour(
    bars: DataFrame,
    order: Sequence[str],
    keys: Sequence[str] = ("symbol", "datetime"),
) -> DataFrame:
    """One bar per key: the copy with the smallest ``order`` tuple.

    ``bars`` must be valid typed bars carrying the ``order`` columns.
    """
    picked = bars.groupBy(*keys).agg(
        F.min_by(F.struct(*MEASURES), F.struct(*order)).alias("_bar")
    )
    return picked.select(*keys, *[F.col(f"_bar.{m}").alias(m) for m in MEASURES])


def first_valid_copy_per_hour(
    typed: DataFrame,
    order: Sequence[str],
    keys: Sequence[str] = ("symbol", "datetime"),
) -> DataFrame:
    """One valid bar per key from typed rows, valid or not: the first valid copy wins.

    Validity leads the ordering, so an invalid copy can only win a key that has
    no valid copy; those keys are dropped after the aggregate. Parsing then
    runs once, in the projection that feeds the partial aggregate, instead of
    once in a filter and again in the projection.
    """
    valid = F.col("invalid_field").isNull()
    picked = typed.groupBy(*keys).agg(
        F.min_by(
            F.struct(*MEASURES, valid.alias("valid")), F.struct((~valid).alias("_late"), *order)
        ).alias("_bar")
    )
    return picked.where(F.col("_bar.valid")).select(
        *keys, *[F.col(f"_bar.{m}").alias(m) for m in MEASURES]
    )


def finite_bars(bars: DataFrame) -> DataFrame:
    """Bars whose five measures are all finite, as the model pipelines need."""
    return bars.where(all_finite(*MEASURES))
