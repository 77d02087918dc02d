"""Aggregates over bars and raw bar rows.

All of these are hash aggregates with a partial phase, so repeated rows of a
hot symbol or hour are combined on the map side before any shuffle. Multi-level
reports aggregate by ``(symbol, datetime)`` first and by ``symbol`` second, so
no task ever holds one symbol's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.parsing import MEASURES


def day_record(bars: DataFrame) -> DataFrame:
    """One record per symbol and UTC date: OHLC of the day, summed volume, bar count."""
    return bars.groupBy("symbol", F.to_date("datetime").alias("date")).agg(
        F.min_by("open", "datetime").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "datetime").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bar_count"),
    )


def latest_bar(bars: DataFrame) -> DataFrame:
    """The newest bar of each symbol, with the symbol's number of bars."""
    agg = bars.groupBy("symbol").agg(
        F.max_by(F.struct("datetime", *MEASURES), "datetime").alias("_b"),
        F.count(F.lit(1)).alias("bars"),
    )
    return agg.select("symbol", "_b.datetime", *[f"_b.{m}" for m in MEASURES], "bars")


def preview(bars: DataFrame, rows: int = 5) -> DataFrame:
    """The first ``rows`` bars by symbol (binary order) and time: a top-k, not a full sort."""
    return bars.orderBy("symbol", "datetime").limit(rows)


def quality_report(typed: DataFrame) -> DataFrame:
    """Per symbol as written: rows, invalid and valid rows, hours, repeats and conflicts.

    ``typed`` is the output of :func:`candlewick.operators.cleaning.type_bars`.
    """
    valid = F.col("invalid_field").isNull()
    per_version = typed.groupBy(
        "symbol", "datetime", valid.alias("valid"), *MEASURES
    ).agg(F.count(F.lit(1)).alias("c"))
    per_hour = per_version.groupBy("symbol", "datetime").agg(
        F.sum("c").alias("rows"),
        F.sum(F.when(F.col("valid"), F.col("c")).otherwise(0)).alias("valid_rows"),
        F.count_if(F.col("valid")).alias("versions"),
    )
    report = per_hour.groupBy("symbol").agg(
        F.sum("rows").alias("rows"),
        F.sum("valid_rows").alias("valid_rows"),
        F.count_if(F.col("valid_rows") > 0).alias("hours"),
        F.count_if(F.col("versions") > 1).alias("conflicting_hours"),
    )
    return report.select(
        "symbol",
        "rows",
        (F.col("rows") - F.col("valid_rows")).alias("invalid_rows"),
        "valid_rows",
        "hours",
        (F.col("valid_rows") - F.col("hours")).alias("repeat_rows"),
        "conflicting_hours",
    )


def conflicting_revisions(valid_rows: DataFrame) -> DataFrame:
    """Hours delivered with two or more distinct value tuples, and the close the load keeps."""
    per_version = valid_rows.groupBy("symbol", "datetime", *MEASURES).agg(
        F.count(F.lit(1)).alias("c"),
        F.min(F.struct("file_name", "line_no")).alias("first_seen"),
    )
    per_hour = per_version.groupBy("symbol", "datetime").agg(
        F.sum("c").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.min_by("close", "first_seen").alias("kept_close"),
    )
    return per_hour.where(F.col("versions") >= 2)


def late_arrivals(valid_rows: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per symbol, valid rows that landed more than a day after their hour closed."""
    delay_hours = (
        F.unix_micros(F.col("received_at").cast("timestamp"))
        - F.unix_micros(F.col("datetime"))
        - 3600 * 1_000_000
    ) / 3.6e9
    staged = valid_rows.select("symbol", delay_hours.alias("delay"))
    agg = staged.groupBy("symbol").agg(
        F.count_if(F.col("delay") > late_after_hours).alias("late_rows"),
        F.max("delay").alias("max_delay_hours"),
    )
    return agg.where(F.col("late_rows") > 0)


def ohlc_violations(bars: DataFrame) -> DataFrame:
    """Bars whose values contradict each other, with the first rule they break."""
    inf = F.lit(float("inf"))
    not_finite = F.lit(False)
    for m in MEASURES:
        not_finite = not_finite | (F.abs(F.col(m)) == inf)
    o, h, lo, c, v = (F.col(m) for m in MEASURES)
    reason = (
        F.when(not_finite, F.lit("not_finite"))
        .when(lo > h, F.lit("low_above_high"))
        .when((o < lo) | (o > h), F.lit("open_out_of_range"))
        .when((c < lo) | (c > h), F.lit("close_out_of_range"))
        .when(v < 0, F.lit("negative_volume"))
    )
    return bars.select("symbol", "datetime", *MEASURES, reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def active_symbols_per_day(bars: DataFrame) -> DataFrame:
    """Distinct symbols with a bar on each UTC date.

    The count is exact. Bars are already one per ``(symbol, hour)``, so the
    distinct pairs ``(date, symbol)`` number at most symbols x days; a
    two-level aggregate over them is as cheap as a sketch and needs no
    tolerance for small counts.
    """
    pairs = bars.select(F.to_date("datetime").alias("date"), "symbol").distinct()
    return pairs.groupBy("date").agg(F.count(F.lit(1)).alias("approx_symbols"))
