"""Recurrent networks: gradients, learning, reproducibility, and training through Spark."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.models import network as nn
from candlewick.models import training
from candlewick.models.training import TrainingPlan, symbol_seed, train


@pytest.mark.parametrize("kind", [nn.STACKED, nn.BIDIRECTIONAL])
def test_gradients_match_finite_differences(kind):
    rng = np.random.default_rng(1)
    arch = nn.Architecture(kind, 3, (4, 3, 2), dense_units=3)
    w = nn.initial_weights(arch, 7) + rng.normal(0, 0.1, arch.size())
    x, y = rng.normal(size=(5, 6, 3)), rng.normal(size=5)

    def loss(weights):
        pred, _ = nn.Network(arch, weights).forward(x)
        return np.mean((pred - y) ** 2)

    net = nn.Network(arch, w)
    pred, state = net.forward(x)
    grad = net.backward(state, 2 * (pred - y) / len(y))
    for i in rng.choice(arch.size(), 40, replace=False):
        step = np.zeros_like(w)
        step[i] = 1e-6
        numeric = (loss(w + step) - loss(w - step)) / 2e-6
        assert abs(numeric - grad[i]) <= 1e-5 * (abs(numeric) + abs(grad[i])) + 1e-9


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("dtype", [np.float32, np.float64])
def test_a_layer_follows_its_gates_without_a_tanh_for_every_step(monkeypatch, dtype):
    rng, tanh = np.random.default_rng(2), np.tanh
    W, U, b = (rng.normal(size=shape).astype(dtype) for shape in ((1, 3, 16), (1, 4, 16), (1, 16)))
    x = rng.normal(size=(1, 5, 6, 3)).astype(dtype)
    x[0, :, 0] *= 1e9  # gates that are fully open or closed
    h, c = np.zeros((2, 6, 4))
    for t in range(5):
        i, f, g, o = np.split(x[0, t].astype(float) @ W[0] + h @ U[0] + b[0], 4, axis=1)
        logistic = lambda z: (1 + tanh(z / 2)) / 2
        c = logistic(f) * c + logistic(i) * tanh(g)
        h = logistic(o) * tanh(c)
    # Its tanh takes several times as long as an exponential.
    monkeypatch.setattr(np, "tanh", None)
    assert np.allclose(nn._lstm_forward(x, W, U, b)[0][0, -1], h, atol=1e-5 if dtype == np.float32 else 1e-12)


@pytest.mark.parametrize("kind", [nn.STACKED, nn.BIDIRECTIONAL])
def test_batches_fill_whole_vectors_with_samples_of_no_weight(monkeypatch, kind):
    rng, sizes, forward = np.random.default_rng(3), [], nn.Network.forward
    arch = nn.Architecture(kind, 2, (4, 3, 2), dense_units=3)
    x, y, first = rng.normal(size=(25, 6, 2)), rng.normal(size=25), nn.initial_weights(arch, 5)
    expected, optimiser = first, nn.Adam(arch.size())
    for rows in (slice(0, 20), slice(20, 25)):
        net = nn.Network(arch, expected)
        pred, state = net.forward(x[rows])
        expected = optimiser.step(expected, net.backward(state, 2 / len(pred) * (pred - y[rows])))
    monkeypatch.setattr(nn.Network, "forward", lambda net, batch: sizes.append(len(batch)) or forward(net, batch))
    fitted, _ = nn.fit_epoch(arch, first, nn.Adam(arch.size()), x, y, np.arange(25), 20)
    assert sizes == [32, 16]
    assert np.allclose(fitted, expected, rtol=0, atol=1e-9)


def test_weight_counts_follow_the_layer_sizes():
    assert nn.architecture(nn.STACKED, 5).size() == 51_651
    assert nn.architecture(nn.BIDIRECTIONAL, 5).size() == 110_551


def _bars(spark, hours=(160, 160)):
    # Made-up bars for the test: a noiseless sine wave per symbol, the last fifth for validation.
    start = dt.datetime(2026, 1, 1)
    rows = []
    for k, n in enumerate(hours):
        for h in range(n):
            v = float(0.5 + 0.4 * np.sin(h / 4.0 + k))
            rows.append((f"S{k}", start + dt.timedelta(hours=h), "train" if h < n - n // 5 else "validation", v, v))
    return spark.createDataFrame(rows, "symbol string, datetime timestamp, split string, close double, label double")


def _local_epochs(values, plan, symbol, epochs):
    """The same training on one machine in double precision: samples, order and optimiser as in the job."""
    arch, seed = plan.arch(), symbol_seed(plan.seed, symbol)
    n = len(values) - len(values) // 5
    places = np.random.default_rng(seed).permutation(np.arange(plan.time_step, n))
    x, y = nn.windows(values[:, None], plan.time_step)[places - plan.time_step], values[places]
    weights, optimiser, log = nn.initial_weights(arch, seed), nn.Adam(arch.size()), []
    for epoch in range(1, epochs + 1):
        order = np.random.default_rng([seed, 0, epoch]).permutation(len(x))
        weights, sums = nn.fit_epoch(arch, weights, optimiser, x, y, order, plan.batch_size)
        log.append(sums)
    return weights, log


@pytest.mark.parametrize("kind", [nn.STACKED, nn.BIDIRECTIONAL])
def test_one_shard_equals_training_on_one_machine(spark, kind):
    plan = TrainingPlan(kind, ("close",), time_step=8, epochs=2, batch_size=16, keep_best=False)
    row = train(_bars(spark, (80,)), plan).first()
    values = 0.5 + 0.4 * np.sin(np.arange(80) / 4.0)
    weights, log = _local_epochs(values, plan, "S0", 2)
    assert np.allclose(row.weights, weights, atol=2e-3) and (row.n_train, row.n_validation) == (56, 8)
    assert np.allclose([(h.loss, h.mae, h.mape) for h in row.history], log, rtol=1e-2)
    places = np.arange(64 + 8, 80)
    found = nn.Network(plan.arch(), np.asarray(row.weights, float)).predict(nn.windows(values[:, None], 8)[places - 8])
    assert np.isclose(row.history[1].val_loss, nn.metrics(values[places], found)[0], rtol=1e-3)


def test_validation_bars_never_change_the_weights(spark):
    plan = TrainingPlan(nn.STACKED, ("close",), time_step=8, epochs=2, batch_size=16)
    bars = _bars(spark, (80,))
    moved = bars.withColumn("label", F.when(F.col("split") == "validation", F.col("label") * 3).otherwise(F.col("label")))
    one, other = train(bars, plan).first(), train(moved, plan).first()
    assert one.weights == other.weights and one.history[0].val_loss != other.history[0].val_loss


def test_shards_are_averaged_into_one_model_that_beats_the_last_close(spark):
    plan = TrainingPlan(nn.STACKED, ("close",), time_step=24, epochs=16, batch_size=30, shard_samples=150, epochs_a_round=4)
    rows = {r.symbol: r for r in train(_bars(spark, (500, 30, 60)), plan).collect()}
    assert set(rows) == {"S0", "S2"}  # 30 bars leave no window before the validation split
    assert [h.epoch for h in rows["S0"].history] == list(range(1, 17))
    best = min(rows["S0"].history, key=lambda h: (h.mape, h.epoch))
    assert rows["S0"].best_epoch == best.epoch
    naive = np.mean(np.diff(0.5 + 0.4 * np.sin(np.arange(424, 500) / 4.0)) ** 2)
    assert best.val_loss < naive


def test_training_without_samples_gives_no_rows(spark):
    plan = TrainingPlan(nn.STACKED, ("close",), epochs=1)
    assert train(_bars(spark, (5,)), plan).collect() == [] and train(_bars(spark).where("false"), plan).collect() == []


def test_one_task_trains_several_shards_as_many_tasks_do(spark, monkeypatch):
    plan = TrainingPlan(nn.STACKED, ("close",), time_step=8, epochs=4, batch_size=30, shard_samples=40, epochs_a_round=2)
    found = []
    for samples in (40, 1000):
        monkeypatch.setattr(training, "block_size", lambda *_: samples)
        blocks = training.deal_blocks(_bars(spark, (160,)), plan, samples)
        found.append((blocks.count(), train(_bars(spark, (160,)), plan).first()))
    (many, parted), (one, whole) = found
    assert (many, one) == (3, 1) and whole.best_epoch == parted.best_epoch
    assert np.allclose(whole.weights, parted.weights, atol=1e-4)
    assert np.allclose([(h.loss, h.val_loss) for h in whole.history], [(h.loss, h.val_loss) for h in parted.history], rtol=1e-3)


def test_first_weights_leave_a_task_one_symbol_at_a_time():
    plan = TrainingPlan(nn.STACKED, ("close",))
    frames = list(training._start(plan)(iter([pd.DataFrame({"symbol": ["A", "B", "C"], "given": [None] * 3})])))
    assert [len(frame) for frame in frames] == [1, 1, 1]
