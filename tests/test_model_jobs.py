"""Model jobs against brute-force local computations on small made-up tables."""

import datetime as dt
import json

import numpy as np
from pyspark.sql import functions as F

from candlewick.models import network as nn
from candlewick.functions.parsing import MEASURES
from candlewick.models.training import TrainingPlan, forecasts
from candlewick.plans import forecasting


def _tables(spark, folder, hours=60):
    # Made-up landed bars and model table for the test.
    start = dt.datetime(2026, 1, 1)
    records = []
    for k, sym in enumerate(("AAA", "BBB")):
        for h in range(hours):
            v = 100 + 10 * np.sin(h / 4.0 + k)
            t = (start + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S")
            records.append(("f", k * 1000 + h, sym, t, str(v), str(v + 1), str(v - 1), str(v), "10", start))
    spark.createDataFrame(
        records,
        "file_name string, line_no bigint, symbol string, datetime string, open string, high string, low string, "
        "close string, volume string, received_at timestamp_ntz",
    ).write.parquet(f"{folder}/bar_records.parquet")
    models = [
        (k, sym, "close_only", 1, nn.STACKED, 24, ["close"], [90.0], [110.0], 2, start + dt.timedelta(hours=40), "trained")
        for k, sym in enumerate(("AAA", "BBB"))
    ]
    spark.createDataFrame(
        models,
        "model_id bigint, symbol string, model_name string, version int, architecture string, time_step int, "
        "features array<string>, feature_min array<double>, feature_max array<double>, epochs int, "
        "trained_at timestamp_ntz, status string",
    ).write.parquet(f"{folder}/models.parquet")
    arch = nn.architecture(nn.STACKED, 1)
    weights = [(k, ["all"], nn.initial_weights(arch, k).tolist()) for k in range(2)]
    spark.createDataFrame(weights, "model_id bigint, layout array<string>, weights array<float>").write.parquet(
        f"{folder}/model_weights.parquet"
    )
    return folder


def test_next_close_forecast_matches_a_local_forecast(spark, workdir):
    tables = _tables(spark, workdir)
    out = {r.symbol: r for r in forecasting.forecast_next_close(spark, tables).collect()}
    assert set(out) == {"AAA", "BBB"}
    bars = forecasting.bars.finite_clean_bars(spark, tables)
    fitted = {
        r.symbol: r
        for r in forecasting.stored_models(spark, tables).collect()
    }
    for sym, row in out.items():
        closes = [r.close for r in bars.where(F.col("symbol") == sym).orderBy("datetime").collect()]
        assert row.datetime == dt.datetime(2026, 1, 1) + dt.timedelta(hours=len(closes))
        z = (np.array(closes[-24:]) - 90.0) / 20.0
        arch = nn.architecture(nn.STACKED, 1)
        pred = nn.Network(arch, np.asarray(fitted[sym].weights)).predict(z[None, :, None])[0]
        assert np.isclose(row.predicted_close, 90.0 + pred * 20.0)


def test_retraining_saves_the_next_free_version(spark, workdir):
    tables = _tables(spark, workdir)
    # A made-up failed version 7 of the first symbol's model.
    failed = spark.read.parquet(f"{tables}/models.parquet").where("symbol = 'AAA'").withColumns(
        {"version": F.lit(7), "status": F.lit("failed"), "model_id": F.lit(9).cast("long")}
    )
    failed.write.mode("append").parquet(f"{tables}/models.parquet")
    found = {r.symbol: r for r in forecasting.stored_models(spark, tables).collect()}
    assert found["AAA"].version == 1 and found["AAA"].next_version == 8
    rows = {r.symbol: r for r in forecasting.retrain_warm_start(spark, tables).collect()}
    assert {s: r.version for s, r in rows.items()} == {"AAA": 8, "BBB": 2}
    assert rows["AAA"].best_epoch == 30 and not np.allclose(rows["AAA"].weights, found["AAA"].weights)


def test_models_with_cut_off_weights_are_passed_over(spark, workdir):
    tables = _tables(spark, workdir)
    weights = spark.read.parquet(f"{tables}/model_weights.parquet").collect()
    cut = [(r.model_id, r.layout, r.weights[: 100 if r.model_id else None]) for r in weights]
    spark.createDataFrame(cut, "model_id bigint, layout array<string>, weights array<float>").write.mode("overwrite").parquet(
        f"{tables}/model_weights.parquet"
    )
    assert [r.symbol for r in forecasting.forecast_next_close(spark, tables).collect()] == ["AAA"]


def test_daily_refresh_retrains_on_the_cached_day(spark, workdir):
    tables = _tables(spark, workdir)
    # Made-up caches of one day for the first symbol, and an older day in the bar store.
    start = dt.datetime(2026, 1, 1)
    bar = lambda h: {k: str(100 + 10 * np.sin(h / 4.0)) for k in ("open", "high", "low", "close", "volume")}
    cached = [{"datetime": str(start + dt.timedelta(hours=h)), **bar(h)} for h in range(24, 48)]
    spark.createDataFrame(
        [(1, "AAA", start + dt.timedelta(hours=49), json.dumps({"cached_data": cached}))],
        "snapshot_id bigint, symbol string, written_at timestamp_ntz, body string",
    ).write.parquet(f"{tables}/cache_snapshots.parquet")
    stored = [(f"{h:024x}", "AAA", "2026-01-01", f"{h:02d}:00:00", tuple(float(v) for v in bar(h).values())) for h in range(24)]
    spark.createDataFrame(
        stored,
        "doc_id string, symbol string, date string, time string, "
        "OHLCV struct<open:double,high:double,low:double,close:double,volume:double>",
    ).write.parquet(f"{tables}/stored_bars.parquet")
    (row,) = forecasting.daily_refresh(spark, tables).collect()
    assert (row.symbol, row.new_bars, row.incumbent_version, row.candidate_version) == ("AAA", 24, 1, 2)
    assert row.promote == (row.candidate_mse < row.incumbent_mse) and row.validation_samples > 0


def _scaled(values):
    return (values - 90.0) / 20.0


def _forecasts_by_hand(spark, tables, symbol, weights=None):
    """Every forecast of a symbol's bars 24 on, in price units, by a local network."""
    model = next(r for r in forecasting.stored_models(spark, tables).collect() if r.symbol == symbol)
    bars = forecasting.bars.finite_clean_bars(spark, tables).where(F.col("symbol") == symbol).orderBy("datetime").collect()
    closes = np.array([r.close for r in bars])
    network = nn.Network(nn.architecture(nn.STACKED, 1), np.asarray(weights or model.weights, float))
    return closes, 90.0 + 20.0 * network.predict(nn.windows(_scaled(closes)[:, None], 24))


def _hour_messages(spark, tables, hours):
    # Made-up hour messages of the first symbol.
    start = dt.datetime(2026, 1, 1)
    rows = []
    for h in range(hours):
        value = str(100 + 10 * np.sin(h / 4.0))
        data = {"datetime": str(start + dt.timedelta(hours=h)), **{k: value for k in ("open", "high", "low", "close", "volume")}}
        rows.append((b"AAA", json.dumps({"format": "hour", "data": data}).encode(), "t", 0, h, start))
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{tables}/topic_records.parquet")


def _models_given_to_retraining(monkeypatch):
    """Let retraining return its models as they are, and note them."""
    given = []

    def unchanged(_, models):
        given.append(models)
        return models.withColumns({"best_epoch": F.lit(30), "n_train": F.lit(1).cast("long")})

    monkeypatch.setattr(forecasting, "retrained", unchanged)
    return given


def test_warm_starts_look_their_models_up_once(spark, workdir, monkeypatch):
    tables, given = _tables(spark, workdir), _models_given_to_retraining(monkeypatch)
    assert sorted(r.version for r in forecasting.retrain_warm_start(spark, tables).collect()) == [2, 2]
    assert not [path for path in given[0].inputFiles() if path.startswith(f"file://{tables}")]


def test_feature_trial_ignores_test_bars_in_its_choice(spark, sf0001, monkeypatch):
    monkeypatch.setattr(forecasting, "STACKED_PLAN", TrainingPlan(nn.STACKED, MEASURES, epochs=2))
    start = dt.datetime(2026, 1, 1)
    # Made-up bars: a sine wave whose last hours, the test split, differ between the two runs.
    rows = [("AAA", start + dt.timedelta(hours=h), *[float(50 + 9 * np.sin(h / 5 + k)) for k in range(5)]) for h in range(220)]
    bars = spark.createDataFrame(rows, "symbol string, datetime timestamp, open double, high double, low double, close double, volume double")
    found = []
    for factor in (1.0, 3.0):
        changed = bars.withColumn("close", F.when(F.col("datetime") >= start + dt.timedelta(hours=190), F.col("close") * factor).otherwise(F.col("close")))
        monkeypatch.setattr(forecasting.topic, "train_message_bars", lambda *_: changed)
        found.append(forecasting.feature_set_trial(spark, sf0001).first().asDict())
    one, other = found
    assert (one["train_samples"], one["validation_samples"], one["test_samples"]) == (130, 9, 9)
    assert one.pop("test_mse") != other.pop("test_mse") and one.pop("naive_test_mse") != other.pop("naive_test_mse") and one == other


def test_training_log_marks_the_kept_epoch(spark, sf0001):
    log = forecasting.model_epochs_of_training(spark, sf0001).toPandas()
    for _, rows in log.groupby("symbol"):
        assert list(rows.sort_values("epoch").epoch) == list(range(1, 31)) and rows.kept.sum() == 1
        assert rows[rows.kept].mape.item() == rows.mape.min() and (rows.mae**2 <= rows.loss * 1.001).all()
    assert log.log_id.is_unique


def test_models_of_one_symbol_are_spread_over_tasks(spark, workdir):
    tables = _tables(spark, workdir)
    bars = forecasting.bars.finite_clean_bars(spark, tables)
    one = forecasting.stored_models(spark, tables).where("symbol = 'AAA'")
    many = one.drop("version").crossJoin(spark.range(1, 13).select(F.col("id").cast("int").alias("version")))
    made = forecasts(bars, many, next_hour=True, windows=False).withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(made.version) == list(range(1, 13)) and made.task.nunique() > 1 and made.predicted_close.nunique() == 1


def test_weights_are_read_row_by_row(spark, workdir):
    tables = _tables(spark, workdir)
    plan = forecasting.stored_models(spark, tables)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "weights#" in line]
    assert scans and all("Batched: false" in line for line in scans)
