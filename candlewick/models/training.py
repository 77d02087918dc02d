"""Training and applying next-close networks as Spark jobs.

Bars travel, not windows: a symbol's scaled bars reach a task once, which cuts the look-back windows as views of them.
After de-duplication a symbol has one bar an hour at most, so its bars fit in a task however often they were sent.

A symbol's training samples are dealt into shards of bounded size. All shards are fitted from the same weights for some epochs
with mini-batch Adam in single precision, then averaged, weighted by sample count (McMahan et al., 2017). A symbol with one
shard is trained exactly as on one machine.

Neighbouring shards form a block, which one task fits and averages by itself. A symbol with one block is trained from the first epoch to the last in
one task, and only its result leaves it. The blocks of other symbols are averaged after each round: the state is written below
the checkpoint root and read back, which cuts the lineage and survives the loss of an executor. Blocks are the smaller, the
fewer samples there are for the cluster's cores.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.parsing import MEASURES
from candlewick.models import network as nn
from candlewick.session import read_arrays_by_row, scratch_path, ship_package

TRAIN, VALIDATION = "train", "validation"
HOUR_MICROS = 3_600_000_000
# Scaled values are held at this size in training, so that their squares stay within single precision.
LARGEST = 1e18
LOG = "epoch:int,loss:double,mae:double,mape:double,val_loss:double,val_mae:double,val_mape:double"
BLOCK_SCHEMA = (
    "symbol string, block int, blocks int, first_shard int, n_train bigint, n_validation bigint, bars array<float>, labels array<float>, "
    "train array<int>, ends array<int>, validation array<int>"
)
RESULT_SCHEMA = f"symbol string, weights array<float>, best_epoch int, n_train bigint, n_validation bigint, history array<struct<{LOG}>>"
STATE_SCHEMA = (
    "symbol string, epoch int, weights array<float>, m array<float>, v array<float>, t int, "
    f"best_weights array<float>, best_metric double, best_epoch int, history array<struct<{LOG}>>"
)
FITTED_SCHEMA = (
    "symbol string, epoch int, n bigint, weights array<float>, m array<float>, v array<float>, t int, "
    "loss double, mae double, mape double"
)
METRICS = ("loss", "mae", "mape")
# A year of a symbol's hours; no block holds more training samples.
LARGEST_BLOCK = 8784
FORECAST_SCHEMA = (
    "symbol string, model_name string, version int, datetime timestamp, scaled_close double, predicted_close double, "
    "close double, previous_close double"
)


@dataclass(frozen=True)
class TrainingPlan:
    """What to train: architecture, window, features and the optimisation schedule.

    ``reach_back`` lets the first windows of a split use the bars before it; otherwise no window crosses a split's start.
    """

    kind: str
    features: tuple[str, ...]
    time_step: int = 24
    epochs: int = 30
    batch_size: int = 30
    seed: int = 0
    monitor: str = "mape"
    keep_best: bool = True
    reach_back: bool = False
    shard_samples: int = 512
    epochs_a_round: int = 8

    def arch(self) -> nn.Architecture:
        return nn.architecture(self.kind, len(self.features))


def symbol_seed(seed: int, symbol: str) -> int:
    return (seed * 1_000_003 + zlib.crc32(symbol.encode("utf-8"))) % (2**32)


def _names(schema: str) -> list[str]:
    """Column names of a schema without nested fields of its own."""
    return [part.split()[0] for part in schema.split("<struct")[0].split(", ")]


def deal_blocks(bars: DataFrame, plan: TrainingPlan, block_samples: int) -> DataFrame:
    """One row for each block of shards: its symbol's bars, and where its training and validation samples stand in them."""

    def deal(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("datetime")
        symbol, split = pdf["symbol"].iloc[0], pdf["split"].to_numpy()
        before = np.arange(len(pdf)) if plan.reach_back else pdf.groupby("split").cumcount().to_numpy()
        train, validation = (np.flatnonzero((before >= plan.time_step) & (split == name)) for name in (TRAIN, VALIDATION))
        held = lambda columns: pdf[columns].to_numpy(float).clip(-LARGEST, LARGEST).astype(np.float32)
        values, labels = held([f"x_{f}" for f in plan.features]).ravel(), held("label")
        mixed = np.random.default_rng(symbol_seed(plan.seed, symbol)).permutation(train)
        shards = np.array_split(mixed, -(-len(train) // plan.shard_samples)) if len(train) else []
        size = max(1, block_samples // plan.shard_samples)
        blocks = [(first, shards[first : first + size]) for first in range(0, len(shards), size)]
        rows = [
            (symbol, k, len(blocks), first, len(train), len(validation), values, labels, np.concatenate(own), np.cumsum([len(x) for x in own[:-1]]), [] if k else validation)
            for k, (first, own) in enumerate(blocks)
        ]
        return pd.DataFrame(rows, columns=_names(BLOCK_SCHEMA))

    columns = [F.col(f).cast("double").alias(f"x_{f}") for f in plan.features]
    return bars.select("symbol", "datetime", "split", "label", *columns).groupBy("symbol").applyInPandas(deal, BLOCK_SCHEMA)


def sample_windows(row, plan: TrainingPlan) -> np.ndarray:
    """A view of all windows of a block's bars; the window of bar ``i`` is at ``i - time_step``."""
    return nn.windows(np.asarray(row.bars, np.float32).reshape(-1, len(plan.features)), plan.time_step)


def _fit_block(plan: TrainingPlan, row, weights: np.ndarray, moments: tuple, steps: int, done: int, epochs: int):
    """Fit every shard of a block from the same state, ``done`` epochs on.

    Returns the shards' mean weights and metrics after each epoch, their mean moments, and the optimiser's steps. ``moments`` of None are zeros.
    """
    arch, places, labels, windows = plan.arch(), np.asarray(row.train), np.asarray(row.labels, np.float32), sample_windows(row, plan)
    log, mean_moments, most = [[0.0, 0.0] for _ in range(epochs)], [0.0, 0.0], 0
    for shard, own in enumerate(np.split(places, np.asarray(row.ends, int)), row.first_shard):
        x, y, share = np.ascontiguousarray(windows[own - plan.time_step]), labels[own], len(own) / len(places)
        optimiser, fitted = nn.Adam(arch.size(), dtype=np.float32), weights
        if moments[0] is not None:
            optimiser.m, optimiser.v, optimiser.t = *(np.asarray(m, np.float32) for m in moments), steps
        for k, entry in enumerate(log):
            order = np.random.default_rng([symbol_seed(plan.seed, row.symbol), shard, done + k + 1]).permutation(len(x))
            fitted, sums = nn.fit_epoch(arch, fitted, optimiser, x, y, order, plan.batch_size)
            entry[0], entry[1] = entry[0] + share * fitted, entry[1] + share * np.array(sums)
        mean_moments = [mean + share * m for mean, m in zip(mean_moments, (optimiser.m, optimiser.v))]
        most = max(most, optimiser.t)
    return [(mean.astype(np.float32), sums) for mean, sums in log], tuple(mean_moments), most


def _judge(plan: TrainingPlan, row, log: list, done: int, best: tuple, history: list) -> tuple:
    """Append each epoch's metrics to ``history``, with those on the validation samples of ``row``; the best weights, metric and epoch so far."""
    places, labels, windows = np.asarray(row.validation, int), np.asarray(row.labels, np.float32), sample_windows(row, plan)
    for epoch, (weights, sums) in enumerate(log, done + 1):
        entry = {"epoch": epoch, **dict(zip(METRICS, map(float, sums)))}
        found = nn.metrics(labels[places], nn.Network(plan.arch(), weights).predict(windows[places - plan.time_step])) if len(places) else (None,) * 3
        history.append(entry | dict(zip((f"val_{name}" for name in METRICS), found)))
        value = entry[plan.monitor]
        if not plan.keep_best or (np.isfinite(value) and value < best[1]):
            best = weights, value, epoch
    return best


def _first_weights(plan: TrainingPlan, row) -> np.ndarray:
    """Given weights, else seeded ones."""
    given = row.given if row.given is not None else nn.initial_weights(plan.arch(), symbol_seed(plan.seed, row.symbol))
    return np.asarray(given, np.float32)


def _train_whole(plan: TrainingPlan):
    """All epochs of symbols with one block."""

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nn.limit_blas_threads()
        for row in (row for frame in frames for row in frame.itertuples()):
            weights, moments, steps, history = _first_weights(plan, row), (None, None), 0, []
            best = weights, np.inf, 0
            for done in range(0, plan.epochs, plan.epochs_a_round):
                log, moments, steps = _fit_block(plan, row, weights, moments, steps, done, min(plan.epochs_a_round, plan.epochs - done))
                best, weights = _judge(plan, row, log, done, best, history), log[-1][0]
            yield pd.DataFrame([(row.symbol, best[0], best[2], row.n_train, row.n_validation, history)], columns=_names(RESULT_SCHEMA))

    return fit


def _fit_round(plan: TrainingPlan, epochs: int):
    """Some epochs of one block of a symbol with several."""

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nn.limit_blas_threads()
        for row in (row for frame in frames for row in frame.itertuples()):
            log, moments, steps = _fit_block(plan, row, np.asarray(row.weights, np.float32), (row.m, row.v), row.t, row.epoch, epochs)
            # Only a further round needs the moments.
            last = lambda k: moments if k == epochs and row.epoch + k < plan.epochs else (None, None)
            out = [(row.symbol, row.epoch + k, len(row.train), weights, *last(k), steps, *sums) for k, (weights, sums) in enumerate(log, 1)]
            yield pd.DataFrame(out, columns=_names(FITTED_SCHEMA))

    return fit


def _average(plan: TrainingPlan):
    def average(fitted: pd.DataFrame, context: pd.DataFrame) -> pd.DataFrame:
        nn.limit_blas_threads()
        state, log = next(context.itertuples()), []
        for _, part in fitted.groupby("epoch"):
            share = part["n"].to_numpy(float) / part["n"].sum()
            mean = lambda column: sum(s * np.asarray(values) for s, values in zip(share, part[column]))
            log.append((mean("weights").astype(np.float32), [mean(name) for name in METRICS]))
        moments = (None, None) if part["m"].iloc[0] is None else (mean("m"), mean("v"))
        history = list(state.history)
        best = _judge(plan, state, log, state.epoch, (state.best_weights, state.best_metric, state.best_epoch), history)
        row = (state.symbol, state.epoch + len(log), log[-1][0], *moments, int(part["t"].max()), *best, history)
        return pd.DataFrame([row], columns=_names(STATE_SCHEMA))

    return average


def _start(plan: TrainingPlan):
    """The state before the first epoch, with a fresh optimiser; one symbol at a time, as weights are large."""

    def start(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for frame in frames for row in frame.itertuples()):
            weights = _first_weights(plan, row)
            yield pd.DataFrame([(row.symbol, 0, weights, None, None, 0, weights, np.inf, 0, [])], columns=_names(STATE_SCHEMA))

    return start


def block_size(samples: int, cores: int) -> int:
    """Training samples in a block: few enough that every core gets several blocks, and no more than a year's."""
    return min(samples // (8 * cores), LARGEST_BLOCK)


def materialised(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a folder of this run and read it back."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def train(bars: DataFrame, plan: TrainingPlan, initial: DataFrame | None = None) -> DataFrame:
    """Train one network per symbol on its scaled bars.

    ``bars`` has ``symbol, datetime, split``, the plan's features and ``label``, all scaled; bars whose split is neither
    ``train`` nor ``validation`` only serve as context of later ones. ``initial`` may hold ``symbol, weights`` to start from, with a fresh
    optimiser. Symbols without a training sample give no row; without any, the result is empty.

    Columns: ``symbol``; ``weights``, those of the epoch with the lowest monitored training metric (the first of equal ones), or of the last epoch
    if the plan does not keep the best; ``best_epoch``; ``n_train`` and ``n_validation``; ``history``, an entry for each epoch with running
    training metrics and the metrics on validation samples after it, which never influence the weights.
    """
    spark = read_arrays_by_row(bars.sparkSession)
    ship_package(spark)
    bars = materialised(bars.select("symbol", "datetime", "split", "label", *[f for f in plan.features if f != "label"]), "training-bars")
    samples = bars.where(F.col("split") == TRAIN).count()
    blocks = materialised(deal_blocks(bars, plan, block_size(samples, spark.sparkContext.defaultParallelism)), "training-blocks")
    whole, parts = blocks.where("blocks = 1"), blocks.where("blocks > 1")
    n_whole, n_parts = blocks.agg(F.count_if(F.col("blocks") == 1), F.count_if(F.col("blocks") > 1)).first()

    def with_given(symbols: DataFrame) -> DataFrame:
        if initial is None:
            return symbols.withColumn("given", F.lit(None).cast("array<float>"))
        return symbols.join(initial.select("symbol", F.col("weights").cast("array<float>").alias("given")), "symbol", "left")

    dealt = lambda rows, n: rows.repartition(max(1, min(n, 10_000)))
    trained = materialised(dealt(with_given(whole), n_whole).mapInPandas(_train_whole(plan), RESULT_SCHEMA), "trained")
    if not n_parts:
        return trained
    context = parts.where("block = 0")
    state = materialised(with_given(context.select("symbol")).mapInPandas(_start(plan), STATE_SCHEMA), "training-state")
    for done in range(0, plan.epochs, plan.epochs_a_round):
        tasks = dealt(parts.join(state.select("symbol", "epoch", "weights", "m", "v", "t"), "symbol"), n_parts)
        fitted = tasks.mapInPandas(_fit_round(plan, min(plan.epochs_a_round, plan.epochs - done)), FITTED_SCHEMA)
        before = state.drop("weights", "m", "v", "t").join(context.select("symbol", "bars", "labels", "validation"), "symbol")
        averaged = fitted.groupBy("symbol").cogroup(before.groupBy("symbol")).applyInPandas(_average(plan), STATE_SCHEMA)
        state = materialised(averaged, "training-state")
    found = state.join(context.select("symbol", "n_train", "n_validation"), "symbol")
    return trained.unionByName(found.select("symbol", F.col("best_weights").alias("weights"), "best_epoch", "n_train", "n_validation", "history"))


def forecasts(bars: DataFrame, models: DataFrame, next_hour: bool = False, windows: bool = True) -> DataFrame:
    """Forecasts of closes by every model of a bar's symbol, each from the ``time_step`` bars just before.

    ``bars`` has ``symbol, datetime`` and the five measures; ``models`` has ``symbol, model_name, version, architecture, time_step,
    features, feature_min, feature_max, weights``, and may have ``after``, the time up to which bars are only context. With ``windows``
    every later bar with a full window is forecast; with ``next_hour`` so is the hour after the newest bar, whose ``close``
    is null. ``previous_close`` is the close of the window's last bar.

    A task holds one model at a time with the bars it needs. Models are dealt one by one, not by symbol, so a symbol may have any number of them.
    """
    spark = read_arrays_by_row(bars.sparkSession)
    ship_package(spark)

    def forecast(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nn.limit_blas_threads()
        for model in (row for frame in frames for row in frame.itertuples()):
            step, features, low, high = model.time_step, list(model.features), np.asarray(model.feature_min), np.asarray(model.feature_max)
            values = np.column_stack([getattr(model, f) for f in features])
            constant = high == low
            scaled = np.where(constant, 0.5, (values - low) / np.where(constant, 1, high - low))
            # The hour after the newest bar is a place like the others.
            times, close = np.append(model.hours, model.hours[-1] + HOUR_MICROS), np.append(model.close, np.nan)
            places = np.arange(step, len(times) if next_hour else len(times) - 1)
            views = nn.windows(np.concatenate([scaled, scaled[-1:]]), step)
            network = nn.Network(nn.architecture(model.architecture, len(features)), np.asarray(model.weights, float))
            found, at = network.predict(views[places - step]), features.index("close")
            yield pd.DataFrame({
                "symbol": model.symbol, "model_name": model.model_name, "version": model.version, "hour": times[places], "scaled_close": found,
                "predicted_close": low[at] + found * (high[at] - low[at]), "close": close[places], "previous_close": close[places - 1],
            })

    after = F.unix_micros(F.col("after").cast("timestamp")) if "after" in models.columns else F.lit(None).cast("long")
    own = models.where(F.array_contains("features", "close")).withColumn("model", F.to_json(F.struct("symbol", "model_name", "version")))
    series = bars.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct(F.unix_micros("datetime").alias("hours"), *MEASURES))).alias("bars"))
    fields = ["model", "symbol", "model_name", "version", "architecture", "time_step", "features", "feature_min", "feature_max"]
    context = F.size(F.filter("bars", lambda bar: bar["hours"] <= F.col("after"))) if windows else F.size("bars")
    needed = F.slice("bars", F.greatest(context - F.col("time_step"), F.lit(0)) + 1, F.size("bars"))
    due = own.select(*fields, after.alias("after")).join(series, "symbol").select(*fields, needed.alias("bars"))
    due = due.where(F.size("bars") >= F.col("time_step") + int(not next_hour)).select(*fields, "bars.hours", *[f"bars.{m}" for m in MEASURES])
    tasks = max(8 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Weights are large: they travel once, to the task of their model.
    joined = due.repartition(tasks, "model").join(own.select("model", "weights").repartition(tasks, "model"), "model")
    made = joined.mapInPandas(forecast, FORECAST_SCHEMA.replace("datetime timestamp", "hour long"))
    return made.select(
        "symbol", "model_name", "version", F.timestamp_micros("hour").alias("datetime"), "scaled_close", "predicted_close",
        F.nanvl("close", F.lit(None).cast("double")).alias("close"), "previous_close",
    )
