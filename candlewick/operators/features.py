"""Feature selection, min-max scaling and its inverse, keyed by symbol.

The scaler follows MLlib's ``MinMaxScaler`` at its default range 0..1: a
feature is mapped to ``(x - min) / (max - min)``, a constant feature to 0.5,
and values outside the fitted range are not clipped. MLlib fits one range over
a whole frame; here every symbol gets its own, so one job scales any number of
symbols.

Ranges are computed either with an aggregate (:func:`fit_ranges`, one row per
symbol) or in place over the symbol's window (:func:`scale_in_place`). The
window form reuses the ``symbol`` exchange that the later ordered windows need,
so fitting and windowing share one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.parsing import MEASURES


def scaled(x: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo)``, or 0.5 when the range is a single value."""
    return F.when(hi == lo, F.lit(0.5)).otherwise((x - lo) / (hi - lo))


def unscaled(y: Column, lo: Column, hi: Column) -> Column:
    """Return a scaled value to the units of its range: ``lo + y * (hi - lo)``."""
    return lo + y * (hi - lo)


def select_features(bars: DataFrame, features: Sequence[str] = MEASURES) -> DataFrame:
    """Keep ``symbol``, ``datetime`` and the listed features in the given order."""
    unknown = [f for f in features if f not in bars.columns]
    if unknown:
        raise ValueError(f"unknown features: {unknown}")
    return bars.select("symbol", "datetime", *features)


def fit_ranges(
    bars: DataFrame, features: Sequence[str] = MEASURES, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Per key, the minimum and maximum of each feature: ``<f>_min``, ``<f>_max``."""
    aggs = []
    for f in features:
        aggs += [F.min(f).alias(f"{f}_min"), F.max(f).alias(f"{f}_max")]
    return bars.groupBy(*keys).agg(*aggs)


def apply_ranges(
    bars: DataFrame,
    ranges: DataFrame,
    features: Sequence[str] = MEASURES,
    keys: Sequence[str] = ("symbol",),
    keep: Sequence[str] = ("datetime",),
) -> DataFrame:
    """Scale features with ranges fitted elsewhere (for example stored with a model)."""
    joined = bars.join(ranges, list(keys), "inner")
    return joined.select(
        *keys,
        *keep,
        *[
            scaled(F.col(f), F.col(f"{f}_min"), F.col(f"{f}_max")).alias(f"{f}_scaled")
            for f in features
        ],
    )


def scale_in_place(
    bars: DataFrame,
    features: Sequence[str] = MEASURES,
    keys: Sequence[str] = ("symbol",),
    keep: Sequence[str] = ("datetime",),
    suffix: str = "_scaled",
) -> DataFrame:
    """Scale each feature by the range of its key's rows, fitted over a window."""
    k = Window.partitionBy(*keys)
    return bars.select(
        *keys,
        *keep,
        *[
            scaled(F.col(f), F.min(f).over(k), F.max(f).over(k)).alias(f"{f}{suffix}")
            for f in features
        ],
    )


def assemble(features: Sequence[str]) -> Column:
    """Pack features into one ordered ``array<double>``."""
    return F.array(*[F.col(f).cast("double") for f in features])


def one_element_vectors(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hold each listed double as a one-element MLlib dense vector."""
    from pyspark.ml.functions import array_to_vector

    return df.select(
        *[c for c in df.columns if c not in columns],
        *[array_to_vector(F.array(F.col(c))).alias(c) for c in columns],
    )


def vector_first(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each vector column by its first element as a double, without a Python UDF."""
    from pyspark.ml.functions import vector_to_array

    return df.select(
        *[c for c in df.columns if c not in columns],
        *[F.get(vector_to_array(F.col(c)), 0).alias(c) for c in columns],
    )
