"""Jobs over landed bar files: clean bars and everything derived from them.

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected. ``clean_bars`` is the shared input: typed,
valid bars, one per ``(symbol, hour)``, the first landed valid copy winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.parsing import MEASURES, is_finite
from candlewick.operators import aggregates, arrivals, cleaning, features, series
from candlewick.session import scratch_path, use_utc
from candlewick.sources import store as sink
from candlewick.sources.tables import read_table

LANDING_ORDER = ("file_name", "line_no")
RAW_BAR_COLUMNS = ("symbol", "datetime", *MEASURES)


def bar_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed bar records table."""
    return read_table(use_utc(spark), tables_dir, "bar_records")


def clean_bars_from(records: DataFrame) -> DataFrame:
    """Typed, valid bars from raw bar records, one per symbol and hour."""
    typed = cleaning.type_bars(records, keep=LANDING_ORDER)
    return cleaning.first_valid_copy_per_hour(typed, order=LANDING_ORDER)


def clean_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, valid, de-duplicated hourly bars from the landed bar files."""
    return clean_bars_from(bar_records(spark, tables_dir))


def clean_and_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bars, after writing the invalid rows to a quarantine in a folder of this run."""
    sink.append_rows(quarantined_bar_records(spark, tables_dir), f"{scratch_path(spark, 'clean-bars')}/quarantine")
    return clean_bars(spark, tables_dir)


def point_in_time_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training samples from the windows that a live forecaster would have seen as each bar arrived."""
    arrived = cleaning.valid_bars(bar_records(spark, tables_dir), keep=("received_at", *LANDING_ORDER))
    return arrivals.samples_as_known(cleaning.finite_bars(arrived), ("received_at", *LANDING_ORDER))


def quarantined_bar_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows that fail validation, with file, line, failing field and raw text."""
    return cleaning.quarantine(bar_records(spark, tables_dir), keep=LANDING_ORDER)


def finite_clean_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bars whose five measures are all finite, the input of every model step."""
    return cleaning.finite_bars(clean_bars(spark, tables_dir))


def select_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars reduced to the univariate feature list ``[close]``."""
    return features.select_features(clean_bars(spark, tables_dir), ["close"])


def minmax_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, the range of each feature a min-max scaler fits."""
    return features.fit_ranges(finite_clean_bars(spark, tables_dir))


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature scaled to 0..1 by its symbol's range."""
    return features.scale_in_place(finite_clean_bars(spark, tables_dir))


def vector_to_scalar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features scaled one at a time as one-element vectors, unpacked to doubles."""
    cols = [f"{m}_scaled" for m in MEASURES]
    as_vectors = features.one_element_vectors(minmax_scale(spark, tables_dir), cols)
    return features.vector_first(as_vectors, cols).select("symbol", "datetime", *cols)


def close_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bar's close change: the difference from the previous close divided by 100."""
    return series.close_change(clean_bars(spark, tables_dir))


def true_percent_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bar's percentage change from the previous close; null after a zero close."""
    return series.true_percent_change(clean_bars(spark, tables_dir))


def daily_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean close of each bar and the 23 before it; null until 24 bars exist."""
    return series.moving_average(clean_bars(spark, tables_dir), 24, "ma_24")


def lookback_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24-bar OHLCV input windows labelled with the bar's close, unscaled and unsplit."""
    return series.lookback_samples(finite_clean_bars(spark, tables_dir), MEASURES, 24, 0)


def scaled_close_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled 24-bar close windows per symbol: first and last input and the label.

    Scaling runs over the symbol window and the look-back over the same
    window ordered by time, so the plan shuffles once after de-duplication.
    """
    bars = finite_clean_bars(spark, tables_dir)
    z = features.scale_in_place(bars, ["close"], suffix="_z").withColumnRenamed("close_z", "z")
    w = series.by_time()
    return z.select(
        "symbol",
        "datetime",
        F.lag("z", 24).over(w).alias("x_first"),
        F.lag("z", 1).over(w).alias("x_last"),
        F.col("z").alias("label"),
        F.row_number().over(w).alias("_i"),
    ).where(F.col("_i") > 24).drop("_i")


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last fifth of each symbol's finite bars in time is 'validation', the rest 'train'."""
    return series.holdout_split(finite_clean_bars(spark, tables_dir)).select(
        "symbol", "datetime", "split"
    )


def three_way_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's finite bars split in time 70 / 15 / 15 into train, validation and test."""
    return series.three_way_split(finite_clean_bars(spark, tables_dir)).select(
        "symbol", "datetime", "split"
    )


def seeded_shuffle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible order of each symbol's bars within their split (MD5 of seed, symbol, time)."""
    return series.seeded_shuffle(holdout_split(spark, tables_dir), seed=0)


def missing_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps of more than one hour between consecutive bars of a symbol."""
    return series.missing_hours(clean_bars(spark, tables_dir))


def symbol_coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: span of its bars, bars present, hours expected and missing."""
    return series.coverage(clean_bars(spark, tables_dir))


def last_close_baseline_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of forecasting each close by the previous one, the baseline models must beat."""
    bars = clean_bars(spark, tables_dir).where(is_finite("close"))
    return series.last_close_baseline(bars)


def day_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per symbol and UTC date: OHLC of the day, summed volume and bar count."""
    return aggregates.day_record(clean_bars(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five bars by symbol and time."""
    return aggregates.preview(clean_bars(spark, tables_dir), 5)


def latest_bar_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's newest bar with its number of bars."""
    return aggregates.latest_bar(clean_bars(spark, tables_dir))


def ohlc_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose values contradict each other, with the first rule broken."""
    return aggregates.ohlc_violations(clean_bars(spark, tables_dir))


def active_symbols_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct symbols with a bar on each UTC date."""
    return aggregates.active_symbols_per_day(clean_bars(spark, tables_dir))


def bar_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol as written: rows, invalid and valid rows, hours, repeats and conflicting hours."""
    return aggregates.quality_report(cleaning.type_bars(bar_records(spark, tables_dir)))


def valid_bar_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid typed rows with their landing columns, repeats included."""
    return cleaning.valid_bars(
        bar_records(spark, tables_dir), keep=(*LANDING_ORDER, "received_at")
    )


def conflicting_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours delivered with different values, their range of closes and the close kept."""
    return aggregates.conflicting_revisions(valid_bar_rows(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, valid rows that landed more than a day after their hour, and the worst delay."""
    return aggregates.late_arrivals(valid_bar_rows(spark, tables_dir))
