"""Jobs that evaluate stored forecasts and trained models against clean bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import cleaning, evaluation
from candlewick.plans import bars
from candlewick.plans.store import stored_predictions
from candlewick.session import scratch_path, use_utc
from candlewick.sources import models as model_table
from candlewick.sources.tables import read_table

# Forecast moves of at least this many price units are flagged.
MOVE_THRESHOLD = 20.0


def models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(use_utc(spark), tables_dir, "models")


def model_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(use_utc(spark), tables_dir, "model_epochs")


def latest_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.latest_predictions(stored_predictions(spark, tables_dir))


def forecast_move_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = latest_prediction(spark, tables_dir)
    return evaluation.move_screen(latest, bars.clean_bars(spark, tables_dir), MOVE_THRESHOLD)


def forecast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.forecast_errors(
        stored_predictions(spark, tables_dir), bars.clean_bars(spark, tables_dir)
    )


def forecast_error_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.error_quantiles(
        stored_predictions(spark, tables_dir), bars.clean_bars(spark, tables_dir)
    )


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.leaderboard(forecast_errors(spark, tables_dir))


def best_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.best_epochs(model_epochs(spark, tables_dir), "mape")


def promote_if_better(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.promotion(
        models(spark, tables_dir),
        stored_predictions(spark, tables_dir),
        bars.clean_bars(spark, tables_dir),
    )


def unscale_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    finite = cleaning.finite_bars(bars.clean_bars(spark, tables_dir))
    return evaluation.unscale_after_training(models(spark, tables_dir), finite)


def model_table_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save all models to a model table of this run and load the newest trained version of each.

    ``trained_at`` is returned as a UTC timestamp; the instant is the stored one.
    """
    path = scratch_path(spark, "model-table")
    model_table.save_models(models(spark, tables_dir), path)
    newest = model_table.load_models(spark, path)
    return newest.withColumn("trained_at", newest["trained_at"].cast("timestamp"))


def forecast_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model version: distinct finite forecasts, how many a clean bar can score, and the rest.

    A forecast can be scored only once its hour has a clean bar with a finite
    close; unscored forecasts are future hours or hours the feed never
    delivered.
    """
    from pyspark.sql import functions as F

    from candlewick.functions.parsing import is_finite

    made = evaluation.forecasts(stored_predictions(spark, tables_dir))
    actual = bars.clean_bars(spark, tables_dir).where(is_finite("close")).select(
        "symbol", "datetime", F.lit(True).alias("_scored")
    )
    joined = made.join(actual, ["symbol", "datetime"], "left")
    return joined.groupBy(*evaluation.MODEL_KEYS).agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.count("_scored").alias("scored"),
        (F.count(F.lit(1)) - F.count("_scored")).alias("unscored"),
        F.min("datetime").alias("first_hour"),
        F.max("datetime").alias("last_hour"),
    )
