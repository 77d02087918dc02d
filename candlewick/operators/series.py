"""Per-symbol operators over a symbol's bars in time order.

Every function here works on the window ``partitionBy("symbol")
.orderBy("datetime")``. Frames count rows, not hours: gaps are not filled.

Scale: input bars are one row per ``(symbol, hour)`` (see
:func:`candlewick.operators.cleaning.first_copy_per_hour`), so one symbol holds
at most 8,784 rows a year however often its bars were resent; a symbol's
window fits in one task. The exchange on ``symbol`` is shared by every window
in a plan that uses the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.parsing import MEASURES

HOUR_SECONDS = 3600


def by_time(keys: Sequence[str] = ("symbol",)):
    return Window.partitionBy(*keys).orderBy("datetime")


def close_change(bars: DataFrame) -> DataFrame:
    """``percent_change_close``: the change from the previous close divided by 100.

    This keeps the historical definition (a difference scaled by 1/100, not a
    percentage); :func:`true_percent_change` is the corrected form.
    """
    prev = F.lag("close").over(by_time())
    return bars.select(
        "symbol", "datetime", "close", ((F.col("close") - prev) / 100).alias("percent_change_close")
    )


def true_percent_change(bars: DataFrame) -> DataFrame:
    """``pct_change = 100 * (close - prev) / prev``; null on the first bar and when prev is 0."""
    prev = F.lag("close").over(by_time())
    pct = F.when(prev != 0, 100 * (F.col("close") - prev) / prev)
    return bars.select("symbol", "datetime", "close", pct.alias("pct_change"))


def moving_average(bars: DataFrame, bars_in_frame: int = 24, name: str = "ma_24") -> DataFrame:
    """Mean close of each bar and the ``bars_in_frame - 1`` before it; null until the frame is full."""
    frame = by_time().rowsBetween(-(bars_in_frame - 1), 0)
    full = F.count("close").over(frame) == bars_in_frame
    return bars.select(
        "symbol", "datetime", "close", F.when(full, F.avg("close").over(frame)).alias(name)
    )


def lookback_samples(
    bars: DataFrame,
    features: Sequence[str] = MEASURES,
    time_step: int = 24,
    offset: int = 0,
    label: str = "close",
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Pair row ``i`` with rows ``i - time_step`` .. ``i - 1`` as an input window.

    ``x`` lists the preceding rows' features oldest first; the label is
    ``label`` of row ``i + offset`` and the sample's ``datetime`` is that row's.
    Rows without a full window or without a label row give no sample.
    """
    w = by_time(keys)
    vec = F.array(*[F.col(f) for f in features])
    staged = bars.select(
        *keys,
        F.row_number().over(w).alias("_i"),
        F.collect_list(vec).over(w.rowsBetween(-time_step, -1)).alias("x"),
        F.lead("datetime", offset).over(w).alias("_dt"),
        F.lead(label, offset).over(w).alias("label"),
        F.lead(F.lit(1), offset).over(w).alias("_has_label"),
    )
    return staged.where((F.col("_i") > time_step) & F.col("_has_label").isNotNull()).select(
        *keys, F.col("_dt").alias("datetime"), "x", "label"
    )


def holdout_split(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Add ``split``: the last ``floor(n / 5)`` rows of each key are 'validation'."""
    w = by_time(keys)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    r = F.row_number().over(w)
    split = F.when(r > n - F.floor(n / 5), F.lit("validation")).otherwise(F.lit("train"))
    return bars.withColumn("split", split)


def three_way_split(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Add ``split``: ordered 70 / 15 / 15 train, validation and test."""
    w = by_time(keys)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    r = F.row_number().over(w)
    split = (
        F.when(r <= n - F.floor(3 * n / 10), F.lit("train"))
        .when(r <= n - F.floor(3 * n / 20), F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return bars.withColumn("split", split)


def shuffle_key(seed: int, symbol: Column, datetime: Column) -> Column:
    """Hex MD5 of ``seed:symbol:unix-seconds``, the reproducible shuffle order."""
    return F.md5(
        F.concat_ws(":", F.lit(str(seed)), symbol, F.unix_seconds(datetime).cast("string"))
    )


def seeded_shuffle(split_bars: DataFrame, seed: int = 0) -> DataFrame:
    """Rank rows within ``(symbol, split)`` by :func:`shuffle_key`, ties by datetime."""
    w = Window.partitionBy("symbol", "split").orderBy(
        shuffle_key(seed, F.col("symbol"), F.col("datetime")), F.col("datetime")
    )
    return split_bars.select("symbol", "split", "datetime", F.row_number().over(w).alias("rank"))


def _hours_between(a: Column, b: Column) -> Column:
    return F.floor((F.unix_micros(b) - F.unix_micros(a)) / (HOUR_SECONDS * 1_000_000)).cast(
        "bigint"
    )


def missing_hours(bars: DataFrame) -> DataFrame:
    """Each gap of more than one hour between consecutive bars of a symbol."""
    nxt = F.lead("datetime").over(by_time())
    staged = bars.select("symbol", F.col("datetime").alias("gap_start"), nxt.alias("gap_end"))
    gap = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return staged.where(gap > HOUR_SECONDS * 1_000_000).select(
        "symbol",
        "gap_start",
        "gap_end",
        (_hours_between(F.col("gap_start"), F.col("gap_end")) - 1).alias("missing_hours"),
    )


def coverage(bars: DataFrame) -> DataFrame:
    """Per symbol, the span of its bars, their number and the hours missing in the span."""
    agg = bars.groupBy("symbol").agg(
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
        F.count(F.lit(1)).alias("bars"),
    )
    expected = _hours_between(F.col("first_datetime"), F.col("last_datetime")) + 1
    return agg.select(
        "symbol",
        "first_datetime",
        "last_datetime",
        "bars",
        expected.alias("expected_hours"),
        (expected - F.col("bars")).alias("missing_hours"),
    )


def error_metrics(actual: Column, forecast: Column) -> list[Column]:
    """``n``, MSE, MAE and MAPE aggregates of ``actual - forecast``.

    MAPE is ``100 * mean(|e| / max(|actual|, 1e-7))`` so a zero actual cannot
    divide by zero.
    """
    e = actual - forecast
    return [
        F.count(e).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        (100 * F.avg(F.abs(e) / F.greatest(F.abs(actual), F.lit(1e-7)))).alias("mape"),
    ]


def last_close_baseline(bars: DataFrame) -> DataFrame:
    """Errors of forecasting each close by the previous close, per symbol."""
    prev = F.lag("close").over(by_time())
    pairs = bars.select("symbol", "close", prev.alias("prev_close")).where(
        F.col("prev_close").isNotNull()
    )
    return pairs.groupBy("symbol").agg(*error_metrics(F.col("close"), F.col("prev_close")))
