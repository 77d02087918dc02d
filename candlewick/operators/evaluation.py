"""Evaluating stored forecasts and trained models against actual bars.

Forecast rows are keyed by ``(symbol, datetime)`` of the hour they forecast,
so scoring is an equi-join with the bars on that key. The "last close before a
forecast" is an as-of lookup done as one window over the symbol's merged
timeline of bars and forecasts, never a join that pairs every forecast with
every earlier bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.parsing import is_finite
from candlewick.operators.features import scaled, unscaled
from candlewick.operators.series import error_metrics
from candlewick.operators.store import PREDICTION_FIELDS, document_datetime

MODEL_KEYS = ("symbol", "model_name", "version")


def forecasts(predictions: DataFrame) -> DataFrame:
    """Stored predictions with a finite value, exact repeats once, with their ``datetime``."""
    distinct = predictions.where(is_finite("predicted_close")).select(*PREDICTION_FIELDS).distinct()
    return distinct.select(
        "symbol",
        "model_name",
        "version",
        document_datetime(F.col("date"), F.col("time")).alias("datetime"),
        "predicted_close",
    )


def scored(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """Forecasts with the close of their hour's bar: ``e = close - predicted_close``."""
    actual = bars.select("symbol", "datetime", "close")
    joined = forecasts(predictions).join(actual, ["symbol", "datetime"])
    return joined.withColumn("e", F.col("close") - F.col("predicted_close"))


def forecast_errors(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """n, MSE, MAE and MAPE per symbol, model name and version, in price units."""
    s = scored(predictions, bars.where(is_finite("close")))
    return s.groupBy(*MODEL_KEYS).agg(*error_metrics(F.col("close"), F.col("predicted_close")))


def error_quantiles(
    predictions: DataFrame, bars: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of |e| per model version.

    ``percentile_approx`` keeps a bounded sketch per group; with ``accuracy``
    A the rank error is at most n / A, so 10,000 stays within 1% of n.
    """
    s = scored(predictions, bars.where(is_finite("close")))
    q = F.percentile_approx(F.abs(F.col("e")), [0.5, 0.9], accuracy)
    agg = s.groupBy(*MODEL_KEYS).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        *MODEL_KEYS, "n", F.col("_q")[0].alias("p50_abs_error"), F.col("_q")[1].alias("p90_abs_error")
    )


def leaderboard(errors: DataFrame) -> DataFrame:
    """Per symbol, the model version with the lowest MSE; ties by MAE, name, version."""
    fields = ("model_name", "version", "n", "mse", "mae", "mape")
    best = errors.groupBy("symbol").agg(
        F.min_by(F.struct(*fields), F.struct("mse", "mae", "model_name", "version")).alias("_b"),
        F.count(F.lit(1)).alias("models"),
    )
    return best.select("symbol", *[F.col(f"_b.{f}").alias(f) for f in fields], "models")


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Per symbol and model name, the newest forecast; ties by version, then value."""
    rows = predictions.where(
        F.col("predicted_close").isNotNull() & ~F.isnan("predicted_close")
    ).select(
        "symbol",
        "model_name",
        document_datetime(F.col("date"), F.col("time")).alias("datetime"),
        "version",
        "predicted_close",
    )
    order = F.struct("datetime", "version", "predicted_close")
    best = rows.groupBy("symbol", "model_name").agg(
        F.max_by(F.struct("datetime", "version", "predicted_close"), order).alias("_p")
    )
    return best.select("symbol", "model_name", "_p.datetime", "_p.version", "_p.predicted_close")


def last_close_before(points: DataFrame, bars: DataFrame) -> DataFrame:
    """For each point ``(symbol, datetime, ...)``, the close of the symbol's latest bar strictly before it.

    Bars and points form one timeline per symbol; at equal times points sort
    first, so a bar at the same hour is not "before". Points without an
    earlier bar get a null ``last_close``.
    """
    point_cols = [c for c in points.columns if c not in ("symbol", "datetime")]
    actual = bars.where(is_finite("close")).select(
        "symbol", "datetime", F.col("close").alias("_close"), F.lit(1).alias("_kind"),
        *[F.lit(None).cast(points.schema[c].dataType).alias(c) for c in point_cols],
    )
    marks = points.select(
        "symbol", "datetime", F.lit(None).cast("double").alias("_close"), F.lit(0).alias("_kind"), *point_cols
    )
    timeline = actual.unionByName(marks)
    w = (
        Window.partitionBy("symbol")
        .orderBy("datetime", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_last = timeline.select(
        "*", F.last("_close", ignorenulls=True).over(w).alias("last_close")
    )
    return with_last.where(F.col("_kind") == 0).select("symbol", "datetime", *point_cols, "last_close")


def move_screen(latest: DataFrame, bars: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Flag forecasts that move at least ``threshold`` price units from the last known close."""
    with_last = last_close_before(latest, bars).where(F.col("last_close").isNotNull())
    move = F.col("predicted_close") - F.col("last_close")
    return with_last.select(
        "symbol",
        "model_name",
        "datetime",
        "predicted_close",
        "last_close",
        move.alias("move"),
        (F.abs(move) >= threshold).alias("flagged"),
    )


def best_epochs(epochs: DataFrame, metric: str = "mape") -> DataFrame:
    """Per model version, the logged epoch with the lowest ``metric``; NaN never wins."""
    ok = epochs.where(F.col(metric).isNotNull() & ~F.isnan(metric))
    best = ok.groupBy(*MODEL_KEYS).agg(
        F.min_by(
            F.struct("epoch", "mape", "loss", "val_mape"), F.struct(metric, "epoch", "log_id")
        ).alias("_e")
    )
    return best.select(*MODEL_KEYS, "_e.epoch", "_e.mape", "_e.loss", "_e.val_mape")


def candidate_and_incumbent(models: DataFrame) -> DataFrame:
    """Per symbol and model name: the newest trained version and the one before it, if any."""
    trained = models.where(F.col("status") == "trained").select("symbol", "model_name", "version")
    w = Window.partitionBy("symbol", "model_name").orderBy(F.col("version").desc())
    ranked = trained.select("*", F.row_number().over(w).alias("_r")).where(F.col("_r") <= 2)
    return ranked.groupBy("symbol", "model_name").agg(
        F.max(F.when(F.col("_r") == 1, F.col("version"))).alias("candidate_version"),
        F.max(F.when(F.col("_r") == 2, F.col("version"))).alias("incumbent_version"),
    )


def promotion(models: DataFrame, predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """Whether each newest trained version replaces the one before, by strictly lower MSE.

    Both versions are compared only on hours that have a clean bar, whatever its close, and a
    forecast from each; an infinite close makes both errors infinite. Forecasts are scored once and tagged with their role;
    one aggregate per hour finds the common hours and one per model sums the
    squared errors over them.
    """
    pairs = candidate_and_incumbent(models)
    roles = pairs.select(
        "symbol", "model_name", F.col("candidate_version").alias("version"), F.lit("candidate").alias("role")
    ).unionByName(
        pairs.where(F.col("incumbent_version").isNotNull()).select(
            "symbol", "model_name", F.col("incumbent_version").alias("version"), F.lit("incumbent").alias("role")
        )
    )
    s = scored(predictions, bars).join(roles, ["symbol", "model_name", "version"])
    is_cand = F.col("role") == "candidate"
    e2 = F.col("e") * F.col("e")
    per_hour = s.groupBy("symbol", "model_name", "datetime").agg(
        F.count_if(is_cand).alias("n_c"),
        F.count_if(~is_cand).alias("n_i"),
        F.sum(F.when(is_cand, e2)).alias("e2_c"),
        F.sum(F.when(~is_cand, e2)).alias("e2_i"),
    )
    common = per_hour.where((F.col("n_c") > 0) & (F.col("n_i") > 0))
    per_model = common.groupBy("symbol", "model_name").agg(
        F.count(F.lit(1)).alias("common_hours"),
        (F.sum("e2_c") / F.sum("n_c")).alias("candidate_mse"),
        (F.sum("e2_i") / F.sum("n_i")).alias("incumbent_mse"),
    )
    out = pairs.join(per_model, ["symbol", "model_name"], "left")
    promote = (
        F.when(F.col("incumbent_version").isNull(), F.lit(True))
        .when(F.col("common_hours").isNull(), F.lit(False))
        .otherwise(F.col("candidate_mse") < F.col("incumbent_mse"))
    )
    return out.select(
        "symbol",
        "model_name",
        "candidate_version",
        "incumbent_version",
        "candidate_mse",
        "incumbent_mse",
        F.coalesce(F.col("common_hours"), F.lit(0)).cast("bigint").alias("common_hours"),
        promote.alias("promote"),
    )


def model_close_range(models: DataFrame) -> DataFrame:
    """Trained models that use close, with the close range stored with them."""
    idx = F.array_position("features", "close")
    return models.where((F.col("status") == "trained") & (idx > 0)).select(
        "symbol",
        "model_name",
        "version",
        F.col("trained_at").cast("timestamp").alias("trained_at"),
        F.try_element_at("feature_min", idx.cast("int")).alias("close_min"),
        F.try_element_at("feature_max", idx.cast("int")).alias("close_max"),
    )


def unscale_after_training(models: DataFrame, bars: DataFrame) -> DataFrame:
    """Scaled stand-in forecasts for bars after each model's training, and their price-unit values."""
    ranges = model_close_range(models)
    later = bars.join(ranges, "symbol").where(F.col("datetime") > F.col("trained_at"))
    z = scaled(F.col("close"), F.col("close_min"), F.col("close_max"))
    with_z = later.select("symbol", "model_name", "version", "datetime", "close_min", "close_max", z.alias("scaled_close"))
    return with_z.select(
        "symbol",
        "model_name",
        "version",
        "datetime",
        "scaled_close",
        unscaled(F.col("scaled_close"), F.col("close_min"), F.col("close_max")).alias("restored_close"),
    )
