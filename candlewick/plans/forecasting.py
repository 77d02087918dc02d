"""Forecasting jobs: train, retrain, score and forecast with recurrent models.

A model is trained per symbol on bars split in time and scaled with the range of the training rows
(see :mod:`candlewick.models.training`). Stored models are rows of the model table with their saved weights beside
them. Jobs that apply or retrain one use each symbol's newest trained model whose weights are complete, or, where models
of several names are compared, the newest of each name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.parsing import MEASURES
from candlewick.models import network as nn
from candlewick.models.training import TRAIN, VALIDATION, TrainingPlan, forecasts, materialised, train
from candlewick.operators import cleaning, samples, series, store
from candlewick.operators.features import scaled
from candlewick.plans import bars, topic
from candlewick.plans.evaluation import models as model_rows
from candlewick.session import read_arrays_by_row, scratch_path, use_utc
from candlewick.sources import store as sink
from candlewick.sources.models import newest_trained, save_models
from candlewick.sources.tables import read_table

STACKED_PLAN = TrainingPlan(nn.STACKED, MEASURES, time_step=24, epochs=30, batch_size=30)
BIDIRECTIONAL_PLAN = TrainingPlan(nn.BIDIRECTIONAL, MEASURES, time_step=24, epochs=40, batch_size=60, keep_best=False)
MODEL_KEYS = ["symbol", "model_name", "version"]
FITTED_MODEL = [*MODEL_KEYS, "architecture", "time_step", "features", "feature_min", "feature_max", "weights"]


# Training -------------------------------------------------------------------


def training_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finite clean bars from landed files, plus train-message bars for hours the files lack."""
    landed = bars.finite_clean_bars(spark, tables_dir)
    history = cleaning.finite_bars(topic.train_message_bars(spark, tables_dir))
    extra = history.join(landed.select("symbol", "datetime"), ["symbol", "datetime"], "left_anti")
    return landed.unionByName(extra.select(*landed.columns))


def trained_models(split_bars: DataFrame, plan: TrainingPlan, model_name: str, version: int = 1) -> DataFrame:
    """Train one model per symbol and return it as model-table rows with weights and training log.

    ``split_bars`` are unscaled bars with their ``split``. ``loss`` to ``val_mape`` are those of the epoch whose weights are kept.
    """
    split_bars = materialised(split_bars, "split-bars")
    state = train(samples.scaled_bars(split_bars, plan.features).withColumn("label", F.col("close")), plan)
    ranges = samples.training_ranges(split_bars, plan.features)
    span = split_bars.groupBy("symbol").agg(F.max("datetime").alias("trained_at"))
    kept = F.get(F.filter("history", lambda h: h["epoch"] == F.col("best_epoch")), 0)
    return state.join(ranges, "symbol").join(span, "symbol").select(
        "symbol",
        F.lit(model_name).alias("model_name"),
        F.lit(version).alias("version"),
        F.lit(plan.kind).alias("architecture"),
        F.lit(plan.time_step).alias("time_step"),
        F.array(*[F.lit(f) for f in plan.features]).alias("features"),
        F.array(*[F.col(f"{f}_min") for f in plan.features]).alias("feature_min"),
        F.array(*[F.col(f"{f}_max") for f in plan.features]).alias("feature_max"),
        F.lit(plan.epochs).alias("epochs"),
        "trained_at",
        F.lit("trained").alias("status"),
        "best_epoch", "n_train", "n_validation",
        *[kept[name].alias(name) for name in ("loss", "mae", "mape", "val_loss", "val_mae", "val_mape")],
        "weights", "history",
    )


def train_stacked_lstm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, a three-layer LSTM fitted for 30 epochs, keeping the epoch with the lowest training MAPE."""
    return trained_models(series.holdout_split(training_bars(spark, tables_dir)), STACKED_PLAN, "stacked_lstm")


def train_bidirectional_lstm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, a bidirectional LSTM with mean and max pooling fitted for 40 epochs, batch 60."""
    return trained_models(series.holdout_split(training_bars(spark, tables_dir)), BIDIRECTIONAL_PLAN, "bidirectional_lstm")


def model_epochs_of_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train each symbol's stacked model on its message history and return the log of every epoch.

    ``kept`` marks the epoch whose weights are kept. The models and the log are written to a folder of this run.
    """
    history = series.holdout_split(cleaning.finite_bars(topic.train_message_bars(use_utc(spark), tables_dir)))
    target = scratch_path(spark, "history-models")
    save_models(trained_models(history, STACKED_PLAN, "stacked_lstm"), f"{target}/models")
    saved = spark.read.parquet(f"{target}/models")
    entries = saved.select(*MODEL_KEYS, "best_epoch", F.inline("history"))
    log = entries.select(
        F.monotonically_increasing_id().alias("log_id"), *MODEL_KEYS, "epoch", "loss", "mae", "mape", "val_loss", "val_mae", "val_mape",
        F.current_timestamp().alias("logged_at"), (F.col("epoch") == F.col("best_epoch")).alias("kept"),
    )
    sink.append_rows(log, f"{target}/model-epochs")
    return spark.read.schema(log.schema).parquet(f"{target}/model-epochs")


def feature_set_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on all five features and on close alone, choose by validation error, and report the choice's error on test data.

    Errors are in scaled units. Test samples take no part in training or choice. The chosen models are saved in a folder of this run.
    """
    split = series.three_way_split(cleaning.finite_bars(topic.train_message_bars(use_utc(spark), tables_dir)))
    target = scratch_path(spark, "feature-trial")
    split.write.parquet(f"{target}/bars")
    split = spark.read.parquet(f"{target}/bars")
    for name, features in (("ohlcv", MEASURES), ("close", ("close",))):
        plan = TrainingPlan(nn.STACKED, features, epochs=STACKED_PLAN.epochs, batch_size=STACKED_PLAN.batch_size)
        save_models(trained_models(split, plan, name), f"{target}/candidates")
    candidates = spark.read.parquet(f"{target}/candidates")
    # A sample's window lies within its split.
    place = F.row_number().over(Window.partitionBy("symbol", "split").orderBy("datetime"))
    sampled = split.select("symbol", "datetime", "split", (place > 24).alias("whole")).where("whole").drop("whole")
    errors = scaled_errors(forecasts(split, candidates), candidates).join(sampled, ["symbol", "datetime"])
    mse = lambda name, part, error: F.avg(F.when((F.col("model_name") == name) & (F.col("split") == part), F.col(error) ** 2))
    count = lambda part: F.count_if((F.col("model_name") == "close") & (F.col("split") == part))
    found = errors.groupBy("symbol").agg(
        count(TRAIN).alias("train_samples"), count(VALIDATION).alias("validation_samples"), count("test").alias("test_samples"),
        mse("ohlcv", VALIDATION, "error").alias("ohlcv_validation_mse"), mse("close", VALIDATION, "error").alias("close_validation_mse"),
        mse("ohlcv", "test", "error").alias("ohlcv_test"), mse("close", "test", "error").alias("close_test"),
        mse("close", "test", "naive_error").alias("naive_test_mse"),
    ).where("train_samples > 0 AND validation_samples > 0 AND test_samples > 0")
    better = F.col("ohlcv_validation_mse") < F.col("close_validation_mse")
    result = found.withColumn("chosen", F.when(better, "ohlcv").otherwise("close")).select(
        "symbol", "train_samples", "validation_samples", "test_samples", "ohlcv_validation_mse", "close_validation_mse", "chosen",
        F.when(better, F.col("ohlcv_test")).otherwise(F.col("close_test")).alias("test_mse"), "naive_test_mse",
    )
    result.write.parquet(f"{target}/trial")
    result = spark.read.parquet(f"{target}/trial")
    chosen = result.select("symbol", F.col("chosen").alias("model_name"))
    save_models(candidates.join(chosen, ["symbol", "model_name"], "left_semi"), f"{target}/models")
    return result


# Stored models --------------------------------------------------------------


def weight_count() -> Column:
    """How many weights a model's architecture and number of features ask for."""
    sizes = [
        F.when((F.col("architecture") == kind) & (F.size("features") == n), nn.architecture(kind, n).size())
        for kind in (nn.STACKED, nn.BIDIRECTIONAL)
        for n in range(1, len(MEASURES) + 1)
    ]
    return F.coalesce(*sizes)


def with_weights(spark: SparkSession, tables_dir: str, models: DataFrame) -> DataFrame:
    """Models with their saved weights; those whose weights are lost or cut off cannot be applied and are left out."""
    weights = read_table(read_arrays_by_row(spark), tables_dir, "model_weights").select("model_id", "weights")
    return models.join(weights, "model_id").where(F.size("weights") == weight_count())


def with_next_version(spark: SparkSession, tables_dir: str, models: DataFrame) -> DataFrame:
    """Add ``next_version``, which follows the highest stored version of the name, failed ones included."""
    free = model_rows(spark, tables_dir).groupBy("symbol", "model_name").agg((F.max("version") + 1).alias("next_version"))
    return models.join(free, ["symbol", "model_name"])


def current_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest trained version of every model, by symbol and name, with weights or without."""
    rows = model_rows(spark, tables_dir)
    return newest_trained(rows, ("model_id", *FITTED_MODEL[:-1], "epochs", F.col("trained_at").cast("timestamp").alias("trained_at")))


def stored_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's most recently trained model that forecasts close and has complete weights."""
    trained = model_rows(spark, tables_dir).where((F.col("status") == "trained") & F.array_contains("features", "close"))
    # The choice needs only the models' rows; sorted with them, the weights of a symbol's many models would fill a task.
    usable = with_weights(spark, tables_dir, trained).drop("weights")
    w = Window.partitionBy("symbol").orderBy(F.col("trained_at").desc(), F.col("version").desc(), "model_name")
    newest = with_weights(spark, tables_dir, usable.select("*", F.row_number().over(w).alias("_r")).where("_r = 1"))
    return with_next_version(spark, tables_dir, newest.select(*FITTED_MODEL, "epochs", F.col("trained_at").cast("timestamp").alias("trained_at")))


def close_range(end: str) -> Column:
    """The ``feature_min`` or ``feature_max`` of close."""
    return F.element_at(end, F.array_position("features", "close").cast("int"))


def scaled_errors(made: DataFrame, models: DataFrame) -> DataFrame:
    """Forecasts with ``error`` and ``naive_error``, that of the close before, in the model's scaled units."""
    ranges = models.select(*MODEL_KEYS, close_range("feature_min").alias("low"), close_range("feature_max").alias("high"))
    label, before = (scaled(F.col(c), F.col("low"), F.col("high")) for c in ("close", "previous_close"))
    return made.join(ranges, MODEL_KEYS).withColumns({"error": label - F.col("scaled_close"), "naive_error": label - before})


def score_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One next-close forecast per sample window of each symbol, with its stored model."""
    made = forecasts(bars.finite_clean_bars(use_utc(spark), tables_dir), stored_models(spark, tables_dir))
    return made.select(*MODEL_KEYS, "datetime", "scaled_close", "predicted_close")


def forecast_next_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, the close one hour past its newest bar, from its newest 24 bars."""
    made = forecasts(bars.finite_clean_bars(use_utc(spark), tables_dir), stored_models(spark, tables_dir), next_hour=True, windows=False)
    return made.select(*MODEL_KEYS, "datetime", "predicted_close")


# Retraining -----------------------------------------------------------------


def samples_since(series_bars: DataFrame, models: DataFrame, holdout: bool = True) -> DataFrame:
    """Bars of each model's symbol, scaled with the model's stored range, with the ``split`` of the samples they label.

    Bars later than the model's ``after``, and ``fresh`` where bars have that column, with ``time_step`` earlier ones label
    samples; with ``holdout`` the last fifth of them validates. The rest is context. ``symbol`` and ``model_name`` name the model.
    """
    values = F.create_map(*[part for m in MEASURES for part in (F.lit(m), F.col(m))])
    vector = F.transform("features", lambda f, i: scaled(values[f], F.get("feature_min", i), F.get("feature_max", i)))
    fresh = F.col("fresh") if "fresh" in series_bars.columns else F.lit(True)
    own = Window.partitionBy("symbol", "model_name")
    joined = series_bars.join(models.select("symbol", "model_name", "time_step", "features", "feature_min", "feature_max", "after"), "symbol").select(
        "symbol", "model_name", "datetime", vector.alias("x"), F.array_position("features", "close").cast("int").alias("at"),
        (F.coalesce(F.col("datetime") > F.col("after"), F.lit(True)) & fresh & (F.row_number().over(own.orderBy("datetime")) > F.col("time_step"))).alias("sample"),
    )
    counted = joined.select("*", F.count_if("sample").over(own).alias("n"), F.count_if("sample").over(own.orderBy("datetime")).alias("r"))
    held = F.col("r") > F.col("n") - F.floor(F.col("n") / 5) if holdout else F.lit(False)
    split = F.when(~F.col("sample"), "context").when(held, VALIDATION).otherwise(TRAIN)
    return counted.select("symbol", "model_name", "datetime", split.alias("split"), "x", F.element_at("x", F.col("at")).alias("label"))


def retrained(prepared: DataFrame, models: DataFrame, epochs: int = 30, batch_size: int = 30) -> DataFrame:
    """Continue every model from its weights on the training samples of :func:`samples_since`, with a fresh optimiser.

    Columns: the model's, with the new ``weights``, ``best_epoch`` and ``n_train``. Models without a training sample are left out. Models that share an
    architecture and a number of features are trained in one job.
    """
    name = F.to_json(F.struct("symbol", "model_name"))
    shapes = models.select("architecture", F.size("features").alias("n"), "time_step").distinct().collect()
    columns = [c for c in models.columns if c != "weights"]
    found = [models.where("false").select(*columns, F.col("weights").cast("array<float>"), F.lit(0).alias("best_epoch"), F.lit(0).cast("long").alias("n_train"))]
    for kind, n, step in sorted(map(tuple, shapes)):
        own = models.where((F.col("architecture") == kind) & (F.size("features") == n) & (F.col("time_step") == step)).withColumn("name", name)
        names = tuple(f"feature_{i}" for i in range(n))
        plan = TrainingPlan(kind, names, step, epochs, batch_size, keep_best=False, reach_back=True)
        mine = prepared.join(own.select("symbol", "model_name"), ["symbol", "model_name"], "left_semi")
        scaled_bars = mine.select(name.alias("symbol"), "datetime", "split", "label", *[F.get("x", i).alias(f) for i, f in enumerate(names)])
        state = train(scaled_bars, plan, own.select(F.col("name").alias("symbol"), "weights"))
        state = state.select(F.col("symbol").alias("name"), "weights", "best_epoch", "n_train")
        found.append(own.drop("weights").join(state, "name").select(*columns, "weights", "best_epoch", "n_train"))
    return reduce(DataFrame.unionByName, found)


def as_next_version(models: DataFrame) -> DataFrame:
    """Retrained models as rows of the model table under their next free version."""
    return models.withColumns({"version": F.col("next_version"), "status": F.lit("trained")}).drop("next_version", "after", "model_id")


def retrain_warm_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continue each stored model from its weights on bars after it was trained; save as a new version.

    The first new bar's window comes from the bars before ``trained_at``, so a model can be refreshed with
    as little as one new bar.
    """
    fitted = materialised(stored_models(use_utc(spark), tables_dir).withColumn("after", F.col("trained_at")), "incumbents")
    prepared = materialised(samples_since(bars.finite_clean_bars(spark, tables_dir), fitted, holdout=False), "samples")
    newest = prepared.groupBy("symbol", "model_name").agg(F.max("datetime").alias("trained_at"))
    result = as_next_version(retrained(prepared, fitted)).drop("trained_at").join(newest, ["symbol", "model_name"])
    path = scratch_path(spark, "model-table")
    save_models(result, path)
    return spark.read.schema(result.schema).parquet(path)


def model_weight_average_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One training round from each symbol's starting weights over its history samples' shards.

    Every shard of a symbol's training samples is fitted for one epoch from the same weights, and the results are averaged
    per symbol, weighted by sample count. Symbols take their architecture from their newest stored model that uses all
    five measures and start from its weights. A symbol without such a model starts a stacked one from seeded weights.
    """
    history = samples.scaled_bars(series.holdout_split(cleaning.finite_bars(topic.train_message_bars(use_utc(spark), tables_dir))))
    history = history.withColumn("label", F.col("close"))
    current = stored_models(spark, tables_dir).where(F.size("features") == len(MEASURES)).select("symbol", "architecture", "weights")
    known = current.where(F.col("architecture") == nn.BIDIRECTIONAL)
    out = []
    for kind, join in ((nn.STACKED, "left_anti"), (nn.BIDIRECTIONAL, "left_semi")):
        base = STACKED_PLAN if kind == nn.STACKED else BIDIRECTIONAL_PLAN
        plan = TrainingPlan(kind, MEASURES, 24, epochs=1, batch_size=base.batch_size, shard_samples=64, epochs_a_round=1, keep_best=False)
        state = train(history.join(known, "symbol", join), plan, current.where(F.col("architecture") == kind))
        entry = F.get("history", 0)
        out.append(state.select("symbol", F.lit(kind).alias("architecture"), "n_train", *[entry[m].alias(m) for m in ("loss", "mae", "mape")], "weights"))
    return out[0].unionByName(out[1])


def daily_refresh(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Refresh each symbol from its cached day of bars: store, average, retrain and validate.

    For every symbol with cached bars the bar store lacks: the new bars are
    appended to a store in a folder of this run; ``ma_24`` is the 24-bar moving average
    at the newest new bar over stored history plus the new bars; the symbol's
    current model is retrained from its weights on the new bars' samples (each
    window reaching back into stored history), with the last fifth of those
    samples held out; the candidate replaces the incumbent only with a strictly
    lower MSE on them. Only candidates that do are saved as trained, under the next free version; the others are
    saved as rejected, so that they never become current.
    """
    from candlewick.plans import payloads as pl
    from candlewick.plans.store import stored_bars
    from candlewick.streaming.ingest import counted_documents

    use_utc(spark)
    order = ("written_at", "snapshot_id", "position")
    snapshots = pl.cache_snapshots(spark, tables_dir)
    if day is not None:
        snapshots = snapshots.where(F.to_date("written_at") == F.lit(day).cast("date"))
    raw = pl.cached_raw_bars(snapshots)
    cached = cleaning.first_valid_copy_per_hour(cleaning.type_bars(raw, keep=order), order)
    docs = stored_bars(spark, tables_dir)
    new = store.absent_from_store(cleaning.finite_bars(cached), docs.select("symbol", "date", "time"))
    target = scratch_path(spark, "daily-refresh")
    new = new.select("symbol", "datetime", *MEASURES)
    new.write.parquet(f"{target}/new-bars")
    new = spark.read.schema(new.schema).parquet(f"{target}/new-bars")
    sink.append_documents(sink.new_doc_ids(store.nest_documents(new)), f"{target}/store")
    history = cleaning.finite_bars(counted_documents(docs)).join(new.select("symbol").distinct(), "symbol", "left_semi")
    both = history.select(*new.columns, F.lit(False).alias("fresh")).union(new.withColumn("fresh", F.lit(True)))
    averages = series.moving_average(both, 24, "ma_24").join(new.select("symbol", "datetime"), ["symbol", "datetime"], "left_semi")
    last_ma = averages.groupBy("symbol").agg(F.count("*").alias("new_bars"), F.max_by("ma_24", "datetime").alias("ma_24"))
    incumbent = stored_models(spark, tables_dir).join(new.select("symbol").distinct(), "symbol", "left_semi").withColumn("after", F.lit(None).cast("timestamp"))
    decided = retrained_and_compared(spark, both, incumbent, f"{target}/models")
    return last_ma.join(decided, "symbol", "left").select(
        "symbol", "new_bars", "ma_24", "model_name", F.col("version").alias("incumbent_version"), F.col("next_version").alias("candidate_version"),
        "validation_samples", F.col("retrained_mse").alias("candidate_mse"), F.col("stored_mse").alias("incumbent_mse"),
        F.coalesce("promoted", F.lit(False)).alias("promote"),
    )


def retrained_and_compared(spark: SparkSession, series_bars: DataFrame, models: DataFrame, path: str) -> DataFrame:
    """Retrain models, compare them with the stored ones on held-out samples, and save them at ``path``.

    One row for each model: its name, version and ``next_version``; numbers of samples; mean squared errors in scaled units on training samples
    before and after, and on held-out ones of the stored and the retrained model; ``promoted``, whether the latter is
    lower. A model that is not promoted is saved with the status ``rejected``, which no job loads.
    """
    # Read once: finding models with complete weights takes a pass over all stored weights.
    models = materialised(models, "incumbents")
    prepared_path = f"{scratch_path(spark, 'retraining')}"
    prepared = samples_since(series_bars, models)
    prepared.write.parquet(f"{prepared_path}/samples")
    prepared = spark.read.schema(prepared.schema).parquet(f"{prepared_path}/samples")
    candidates = retrained(prepared, models)
    candidates.write.parquet(f"{prepared_path}/candidates")
    candidates = spark.read.schema(candidates.schema).parquet(f"{prepared_path}/candidates")
    both = models.select(*FITTED_MODEL, "after", F.lit(False).alias("new")).union(candidates.select(*FITTED_MODEL, "after", F.lit(True)))
    # Versions tell the two apart while they are scored side by side.
    version = F.col("version") * 2 + F.col("new").cast("int")
    made = scaled_errors(forecasts(series_bars, both.withColumn("version", version)), both.withColumn("version", version))
    errors = made.join(prepared.select("symbol", "model_name", "datetime", "split"), ["symbol", "model_name", "datetime"])
    mse = lambda part, new: F.avg(F.when((F.col("split") == part) & (F.col("version") % 2 == new), F.col("error") ** 2))
    compared = errors.groupBy("symbol", "model_name").agg(
        mse(TRAIN, 0).alias("train_mse_before"), mse(TRAIN, 1).alias("train_mse_after"),
        mse(VALIDATION, 0).alias("stored_mse"), mse(VALIDATION, 1).alias("retrained_mse"),
    )
    counts = prepared.groupBy("symbol", "model_name").agg(
        F.count_if(F.col("split") == TRAIN).alias("train_samples"), F.count_if(F.col("split") == VALIDATION).alias("validation_samples")
    )
    zero = F.lit(0).cast("long")
    lower = (F.col("retrained_mse") < F.col("stored_mse")) & ~F.isnan("retrained_mse")
    decided = models.select(*MODEL_KEYS, "next_version").join(counts, ["symbol", "model_name"], "left").join(compared, ["symbol", "model_name"], "left").select(
        *MODEL_KEYS, "next_version", F.coalesce("train_samples", zero).alias("train_samples"), F.coalesce("validation_samples", zero).alias("validation_samples"),
        "train_mse_before", "train_mse_after", "stored_mse", "retrained_mse", F.coalesce(lower, F.lit(False)).alias("promoted"),
    )
    decided.write.parquet(f"{prepared_path}/decisions")
    decided = spark.read.schema(decided.schema).parquet(f"{prepared_path}/decisions")
    judged = as_next_version(candidates).join(decided.select("symbol", "model_name", "promoted"), ["symbol", "model_name"])
    save_models(judged.withColumn("status", F.when(F.col("promoted"), "trained").otherwise("rejected")).drop("promoted"), path)
    return decided
