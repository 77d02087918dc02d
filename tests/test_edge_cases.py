"""Small hand-built cases for each rule: parsing, series, payloads, envelopes, stores, models."""

import datetime as dt
import json
import math

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from candlewick.functions import parsing
from candlewick.operators import aggregates, cleaning, evaluation, features, messages, series, store
from candlewick.plans import bars as bar_jobs
from candlewick.plans import payloads as payload_jobs
from candlewick.plans import store as store_jobs

RAW = "file_name string, line_no bigint, symbol string, datetime string, open string, high string, low string, close string, volume string"


def _raw_rows(spark, rows):
    return spark.createDataFrame(rows, RAW)


@pytest.mark.parametrize(
    "text,expected",
    [
        (" 1.5 ", 1.5),
        ("1e3", 1000.0),
        ("Infinity", math.inf),
        ("-inf", -math.inf),
        ("+2", 2.0),
        (None, None),
        ("", None),
        ("x", None),
        ("1,000", None),
        ("NaN", None),
        ("0x1F", None),
        ("12.5.1", None),
        ("1.5d", None),
        ("١٢٣", None),
    ],
)
def test_measure_rules(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parsing.parse_measure("s")).first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2022-03-01", dt.datetime(2022, 3, 1)),
        (" 2022-03-01 05:00:00 ", dt.datetime(2022, 3, 1, 5)),
        ("2022-03-01T05:00:00Z", dt.datetime(2022, 3, 1, 5)),
        ("2022-03-01 05:00:00.250", dt.datetime(2022, 3, 1, 5, 0, 0, 250000)),
        ("2022-02-30 00:00:00", None),
        ("2022-03-01 24:00:00", None),
        ("03/01/2022", None),
        ("2022-03-01 05:00", None),
        (None, None),
    ],
)
def test_datetime_rules(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parsing.parse_bar_datetime("s")).first()[0]
    assert got == expected


def _series(spark, symbol="S", closes=(100, 110, 105, 120, 140), shuffle=False):
    # Made-up bars for the test: five hourly closes and a constant volume.
    rows = [
        Row(symbol=symbol, datetime=dt.datetime(2026, 3, 1, h), open=float(c), high=float(c), low=float(c),
            close=float(c), volume=10.0)
        for h, c in enumerate(closes)
    ]
    if shuffle:
        rows = rows[::-1]
    return spark.createDataFrame(rows)


def _by_time(df, col):
    return [r[col] for r in df.orderBy("datetime").collect()]


def test_series_operators_on_five_closes(spark):
    bars = _series(spark, shuffle=True).unionByName(_series(spark, "OTHER", (1, 2, 3, 4, 5)))

    def mine(df):
        return df.where(F.col("symbol") == "S")

    scaled_bars = mine(features.scale_in_place(bars))
    assert _by_time(scaled_bars, "close_scaled") == [0, 0.25, 0.125, 0.5, 1]
    assert _by_time(scaled_bars, "volume_scaled") == [0.5] * 5
    change = _by_time(mine(series.close_change(bars)), "percent_change_close")
    assert change[0] is None and np.allclose(change[1:], [0.1, -0.05, 0.15, 0.2])
    ma = _by_time(mine(series.moving_average(bars, 2, "ma")), "ma")
    assert ma == [None, 105, 107.5, 112.5, 130]
    samples = mine(series.lookback_samples(bars, ["close"], 3)).orderBy("datetime").collect()
    assert [[v[0] for v in s.x] for s in samples] == [[100, 110, 105], [110, 105, 120]]
    assert [s.label for s in samples] == [120, 140]
    split = _by_time(mine(series.holdout_split(bars)), "split")
    assert split == ["train"] * 4 + ["validation"]
    base = mine(series.last_close_baseline(bars)).first()
    assert base.n == 4 and base.mse == 187.5 and base.mae == 12.5
    assert abs(base.mape - 10.1596) < 1e-4


def test_three_way_split_of_twenty_bars(spark):
    bars = _series(spark, closes=range(1, 21))
    split = _by_time(series.three_way_split(bars), "split")
    assert split.count("train") == 14 and split.count("validation") == 3 and split.count("test") == 3


def test_true_percent_change(spark):
    got = _by_time(series.true_percent_change(_series(spark, closes=(100, 110, 99))), "pct_change")
    assert got[0] is None and np.allclose(got[1:], [10, -10])


def test_scale_skip_invalid_drops_the_first_row_from_ranges(spark):
    daily = spark.createDataFrame(
        [("S", dt.date(2026, 3, d + 1), float(c), float(c), float(c), float(c), 1.0 + d, float(c))
         for d, c in enumerate((100, 110, 105, 120, 140))],
        "symbol string, date date, open double, high double, low double, close double, volume double, cap double",
    )
    from candlewick.plans.payloads import DAILY_VALUES
    from pyspark.sql import Window

    w = Window.partitionBy("symbol").orderBy("date")
    with_change = daily.withColumn("change", (F.col("close") - F.lag("close").over(w)) / 100)
    kept = with_change.where(parsing.all_finite(*DAILY_VALUES, "change"))
    scaled = features.scale_in_place(kept, ["close"], keep=("date",))
    got = [r.close_scaled for r in scaled.orderBy("date").collect()]
    assert np.allclose(got, [1 / 7, 0, 3 / 7, 1])


def test_unscaling_and_move_screen(spark):
    y = spark.createDataFrame([(0.75, 100.0, 140.0)], "y double, lo double, hi double")
    assert y.select(features.unscaled(F.col("y"), F.col("lo"), F.col("hi"))).first()[0] == 130
    bars = _series(spark)
    preds = spark.createDataFrame(
        [("S", f"m{v}", dt.datetime(2026, 3, 1, 5), float(v)) for v in (160, 120, 159)],
        "symbol string, model_name string, datetime timestamp, predicted_close double",
    )
    flagged = {r.model_name: r.flagged for r in evaluation.move_screen(preds, bars, 20).collect()}
    assert flagged == {"m160": True, "m120": True, "m159": False}


def test_clean_bars_first_landed_copy_wins_and_repeats_do_not_matter(spark):
    # Made-up landed rows for the test, including a revision and a file landed twice.
    rows = [
        ("f1", 1, "S", "2026-03-01 00:00:00", "1", "1", "1", "1", "1"),
        ("f2", 1, "S", "2026-03-01 00:00:00", "2", "2", "2", "2", "2"),
        ("f0", 1, "S", "2026-03-01 00:00:00", "bad", "3", "3", "3", "3"),
        ("f1", 2, "s", "2026-03-01 00:00:00", "4", "4", "4", "4", "4"),
    ]
    once = bar_jobs.clean_bars_from(_raw_rows(spark, rows))
    twice = bar_jobs.clean_bars_from(_raw_rows(spark, rows + rows[:2]).repartition(3))
    want = sorted((r.symbol, r.close) for r in once.collect())
    assert want == [("S", 1.0), ("s", 4.0)]
    assert sorted((r.symbol, r.close) for r in twice.collect()) == want
    q = cleaning.quarantine(_raw_rows(spark, rows), keep=("file_name", "line_no")).collect()
    assert [(r.file_name, r.failing_field, r.raw_value) for r in q] == [("f0", "open", "bad")]


def test_day_record_of_three_bars(spark):
    bars = spark.createDataFrame(
        [("S", dt.datetime(2026, 3, 1, h), 1.0, 9.0, 0.5, float(c), 2.0) for h, c in ((0, 1), (1, 2), (5, 5))],
        "symbol string, datetime timestamp, open double, high double, low double, close double, volume double",
    )
    rec = aggregates.day_record(bars).first()
    assert (rec.close, rec.bar_count, rec.volume) == (5.0, 3, 6.0)


INTRADAY = {
    "Time Series Crypto (60min)": {
        "2022-03-01 02:00:00": {"1. open": "110", "2. high": "112", "3. low": "104", "4. close": "105", "5. volume": "3"},
        "2022-03-01 01:00:00": {"1. open": "100", "2. high": "115", "3. low": "99", "4. close": "110",
                                "5. volume": "20", "9. close": "111"},
        "2022-03-01 00:00:00": {"1. open": "98", "2. high": "101", "3. low": "97", "4. close": "100", "5. volume": "10"},
    }
}


def _payload_table(spark, tmp, bodies):
    rows = [(i, "S", "USD", dt.datetime(2026, 3, 1, 3), b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "payload_id bigint, symbol string, market string, fetched_at timestamp_ntz, body string")
    df.write.parquet(f"{tmp}/quote_payloads.parquet")
    return tmp


def test_intraday_payloads(spark, workdir):
    # Made-up provider bodies for the test, including a note, cut-off JSON and a single entry.
    single = {"Time Series Crypto (60min)": {"2022-03-01 02:00:00": {"4. close": "1"}}}
    tables = _payload_table(
        spark, workdir, [json.dumps(INTRADAY), '{"Note": "busy"}', '{"Time Series', json.dumps(single)]
    )
    scan = payload_jobs.intraday_payload_scan(spark, tables).where("payload_id = 0").collect()
    assert len(scan) == 3
    closes = {r.datetime: r.close for r in scan}
    assert closes["2022-03-01 01:00:00"] == "111"
    latest = payload_jobs.latest_closed_bar(spark, tables).collect()
    assert [(r.payload_id, r.datetime) for r in latest] == [(0, "2022-03-01 01:00:00")]
    history = payload_jobs.history_publish(spark, tables).where("payload_id = 0").orderBy("position").collect()
    assert [r.datetime for r in history] == ["2022-03-01 00:00:00", "2022-03-01 01:00:00", "2022-03-01 02:00:00"]
    rejects = {r.payload_id: r.reason for r in payload_jobs.payload_rejects(spark.read.parquet(f"{tables}/quote_payloads.parquet")).collect()}
    assert rejects == {1: "no_series", 2: "no_series", 3: "no_valid_bar"}


def _envelopes(spark, values):
    rows = [(b"S", v, "bars.hourly", 0, i, dt.datetime(2026, 3, 1)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp_ntz")


def test_envelope_decoding_and_routing(spark):
    bar = {"datetime": "2022-03-01 01:00:00", "open": "100", "high": "115", "low": "99", "close": "110", "volume": "20"}
    # Made-up messages for the test, including malformed ones.
    values = [
        json.dumps({"format": "hour", "data": bar}).encode(),
        json.dumps({"format": "train", "data": [bar, bar]}).encode(),
        json.dumps({"format": "train", "data": []}).encode(),
        json.dumps({"format": "other", "data": bar}).encode(),
        json.dumps({"data": bar}).encode(),
        b"{bad",
        b"\xff\xfe",
    ]
    records = _envelopes(spark, values)
    per_offset = {}
    for r in messages.decode(records).collect():
        per_offset[r.offset] = per_offset.get(r.offset, 0) + 1
    assert per_offset[0] == 1 and per_offset[1] == 2 and 2 not in per_offset
    routes = {r.offset: (r.branch, r.reason) for r in messages.route(records).collect()}
    assert routes[0] == ("hour", None) and routes[1] == ("train", None)
    assert routes[3] == ("reject", "unknown_format")
    assert routes[4] == ("reject", "no_format")
    assert routes[5] == ("reject", "undecodable") and routes[6] == ("reject", "undecodable")
    assert messages.first_bars(records, "train", None).count() == 1


def test_encoding_then_decoding_gives_the_bars_back(spark):
    bars = _series(spark, closes=(0.000123, 1e40, 1234567.125, math.inf, 5))
    msgs = messages.hour_messages(bars).select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset")
    )
    back = cleaning.valid_bars(messages.decode(msgs))
    got = sorted((r.datetime, r.close) for r in back.collect())
    assert got == sorted((r.datetime, r.close) for r in bars.collect())


def test_loading_landed_bars_twice_appends_nothing(spark, workdir):
    # Made-up landed rows for the test.
    rows = [("f1", i, "S", f"2026-03-01 0{i}:00:00", "1", "2", "0.5", "1.5", "10") for i in range(5)]
    rows.append(("f1", 9, "S", "2026-03-01 07:00:00", "x", "2", "0.5", "1.5", "10"))
    records = _raw_rows(spark, rows)
    target = f"{workdir}/store"
    first = store_jobs.load_landed_bars(spark, records, target, f"{workdir}/quarantine")
    assert first.count() == 5
    second = store_jobs.load_landed_bars(spark, records.union(records), target)
    assert second.count() == 0
    stored = spark.read.parquet(target)
    assert stored.count() == 5
    assert stored.select("date").distinct().collect()[0].date in ("2026-03-01", dt.date(2026, 3, 1))
    assert spark.read.parquet(f"{workdir}/quarantine").count() == 1


def test_prediction_store_keeps_whole_records_once(spark, workdir):
    # Made-up predictions for the test: an exact repeat, a revision and a NaN.
    rows = [
        ("a", "S", "2026-03-01", "01:00:00", 1.0, "m", 1),
        ("b", "S", "2026-03-01", "01:00:00", 1.0, "m", 1),
        ("c", "S", "2026-03-01", "01:00:00", 2.0, "m", 1),
        ("d", "S", "2026-03-01", "02:00:00", float("nan"), "m", 1),
        ("e", "S", "2026-03-01", "02:00:00", float("nan"), "m", 1),
    ]
    preds = spark.createDataFrame(rows, "doc_id string, symbol string, date string, time string, predicted_close double, model_name string, version int")
    target = f"{workdir}/predictions"
    assert store_jobs.load_predictions(spark, preds, target).count() == 3
    assert store_jobs.load_predictions(spark, preds, target).count() == 0
    kept = sorted(r.doc_id for r in store.distinct_predictions(preds).collect())
    assert kept == ["a", "c", "d"]


def test_error_quantiles_stay_within_the_rank_bound(spark, sf001):
    from candlewick.plans import evaluation as jobs

    got = {(r.symbol, r.model_name, r.version): r for r in jobs.forecast_error_quantiles(spark, sf001).collect()}
    scored = evaluation.scored(
        spark.read.parquet(f"{sf001}/stored_predictions.parquet"), bar_jobs.clean_bars(spark, sf001)
    ).select("symbol", "model_name", "version", F.abs("e").alias("ae"))
    groups = {}
    for r in scored.collect():
        groups.setdefault((r.symbol, r.model_name, r.version), []).append(r.ae)
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].n == n
        for q, col in ((0.5, "p50_abs_error"), (0.9, "p90_abs_error")):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[key][col]]
            assert any(abs(rank - target) <= tol for rank in ranks)


def test_documents_round_trip_to_bars(spark):
    bars = _series(spark)
    back = store.unnest_documents(store.nest_documents(bars))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, bars.select(*back.columns).collect()))


def test_landed_json_lines_read_as_raw_bar_records(spark, workdir):
    from candlewick.sources.landed import read_bar_files

    folder = f"{workdir}/landing"
    import os

    os.makedirs(folder)
    # Made-up landing file for the test: a revision, an unquoted number and a broken line.
    lines = [
        '{"symbol": "S", "datetime": "2026-03-01 00:00:00", "open": "1", "high": "1", "low": "1", "close": "1", "volume": "1"}',
        '{"symbol": "S", "datetime": "2026-03-01 00:00:00", "open": "2", "high": "2", "low": "2", "close": "2", "volume": "2"}',
        '{"symbol": "S", "datetime": "2026-03-01 01:00:00", "open": 3, "high": "3", "low": "3", "close": "3", "volume": "3"}',
        '{"symbol": "S", "datetime": ',
    ]
    with open(f"{folder}/part-1.jsonl", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    records = read_bar_files(spark, folder)
    rows = records.orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [1, 2, 3, 4]
    assert rows[2].open == "3"
    clean = sorted((r.datetime.hour, r.close) for r in bar_jobs.clean_bars_from(records).collect())
    assert clean == [(0, 1.0), (1, 3.0)]


def test_ranges_fitted_elsewhere_scale_like_the_window_fit(spark):
    bars = _series(spark).unionByName(_series(spark, "OTHER", (3, 1, 2, 5, 4)))
    by_window = features.scale_in_place(bars)
    by_ranges = features.apply_ranges(bars, features.fit_ranges(bars))
    key = ["symbol", "datetime"]
    assert sorted(map(tuple, by_window.orderBy(key).collect())) == sorted(
        map(tuple, by_ranges.select(*by_window.columns).orderBy(key).collect())
    )


def test_history_samples_are_scaled_with_their_training_ranges(spark, sf001):
    from candlewick.plans import topic

    ranges = {r.symbol: r for r in topic.history_training_ranges(spark, sf001).collect()}
    samples = topic.history_training_samples(spark, sf001)
    assert samples.count() > 0
    train_labels = samples.where("split = 'train'").groupBy("symbol").agg(
        F.min("label").alias("lo"), F.max("label").alias("hi")
    )
    for r in train_labels.collect():
        assert r.symbol in ranges
        assert -1e-12 <= r.lo and r.hi <= 1 + 1e-12


def test_loading_intraday_payloads_twice_appends_nothing(spark, workdir):
    tables = _payload_table(spark, workdir, [json.dumps(INTRADAY), '{"Note": "busy"}'])
    payloads = spark.read.parquet(f"{tables}/quote_payloads.parquet")
    target, rejects = f"{workdir}/store", f"{workdir}/rejects"
    first = store_jobs.load_intraday_payloads(spark, payloads, target, rejects)
    assert sorted(r.time for r in first.collect()) == ["00:00:00", "01:00:00", "02:00:00"]
    assert store_jobs.load_intraday_payloads(spark, payloads, target).count() == 0
    assert [r.reason for r in spark.read.parquet(rejects).collect()] == ["no_series"]
    kept = {r.time: r.OHLCV.close for r in spark.read.parquet(target).collect()}
    assert kept["01:00:00"] == 111.0


def test_history_training_set_keeps_ranges_with_the_samples(spark, sf0001, workdir):
    from candlewick.plans import topic

    topic.write_history_training_set(spark, sf0001, f"{workdir}/history")
    ranges = spark.read.parquet(f"{workdir}/history/ranges")
    samples = spark.read.parquet(f"{workdir}/history/samples")
    assert set(ranges.columns) >= {"symbol", "close_min", "close_max"}
    assert {r.symbol for r in samples.select("symbol").distinct().collect()} <= {
        r.symbol for r in ranges.collect()
    }
    assert spark.read.parquet(f"{workdir}/history/rejects").count() >= 0


def test_line_numbers_hold_when_a_landing_file_is_split(spark, workdir):
    import os

    from candlewick.sources.landed import read_bar_files

    folder = f"{workdir}/landing"
    os.makedirs(folder)
    # Made-up landing file for the test, large enough to be read in several splits.
    with open(f"{folder}/big.jsonl", "w") as fh:
        for i in range(400):
            fh.write(json.dumps({"symbol": "S", "datetime": "2026-03-01 00:00:00", "open": str(i), "high": "1",
                                 "low": "1", "close": str(i), "volume": "1"}) + "\n" * (1 + (i % 3 == 0)))  # blank lines count
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        from candlewick.sources.landed import LANDED_BAR

        assert spark.read.schema(LANDED_BAR).json(folder).rdd.getNumPartitions() > 1
        rows = read_bar_files(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted((r.line_no, r.close) for r in rows) == [(i + 1 + (i + 2) // 3, str(i)) for i in range(400)]


def test_samples_hold_only_what_had_arrived(spark):
    from candlewick.operators.arrivals import samples_as_known

    start = dt.datetime(2026, 1, 1)
    # Made-up arrivals: hour 3 comes after hour 5, hour 4 is revised later, hour 7 is missing.
    arrivals = [(0, 1), (1, 2), (2, 3), (4, 5), (5, 6), (3, 7), (4, 8), (6, 9), (8, 10), (9, 11)]
    rows = [("S", start + dt.timedelta(hours=h), *[float(h + 100 * (n == 6))] * 5, start + dt.timedelta(days=1, hours=at), n) for n, (h, at) in enumerate(arrivals)]
    schema = "symbol string, datetime timestamp, open double, high double, low double, close double, volume double, received_at timestamp_ntz, line_no int"
    found = samples_as_known(spark.createDataFrame(rows, schema).repartition(4), ("received_at", "line_no"), 3).orderBy("datetime").collect()
    assert [((r.datetime - start).seconds // 3600, [x[0] for x in r.x], r.label) for r in found] == [
        (3, [0, 1, 2], 3), (5, [1, 2, 4], 5), (6, [2, 4, 5], 6), (9, [5, 6, 8], 9)
    ]


def test_repeated_and_unplaced_arrivals_keep_their_order(spark):
    from candlewick.operators.arrivals import samples_as_known

    start = dt.datetime(2026, 1, 1)
    # Made-up arrivals at one time: the file, then the line decides; a missing file name comes first, and line 9 revises hour 0.
    places = [(1, None, 5), (0, "a", 2), (2, "a", 10), (3, "b", 1), (0, "b", 9)]
    rows = [("S", start + dt.timedelta(hours=h), *[float(line)] * 5, start, name, line) for h, name, line in places]
    schema = "symbol string, datetime timestamp, open double, high double, low double, close double, volume double, received_at timestamp_ntz, file_name string, line_no int"
    found = samples_as_known(spark.createDataFrame(rows * 2, schema).repartition(3), ("received_at", "file_name", "line_no"), 2).orderBy("datetime").collect()
    assert [((r.datetime - start).seconds // 3600, [x[0] for x in r.x], r.label) for r in found] == [(3, [5, 10], 1)]


def test_an_hour_with_an_infinite_close_is_common(spark):
    from candlewick.operators import evaluation

    hour = dt.datetime(2026, 1, 1)
    # Made-up model versions, forecasts and bars; the second bar's close is infinite.
    models = spark.createDataFrame([("S", "m", 1, "trained"), ("S", "m", 2, "trained")], "symbol string, model_name string, version int, status string")
    made = [("S", "2026-01-01", f"0{h}:00:00", 1.0, "m", v) for h in (0, 1) for v in (1, 2)]
    predictions = spark.createDataFrame(made, "symbol string, date string, time string, predicted_close double, model_name string, version int")
    bars = spark.createDataFrame([("S", hour, 2.0), ("S", hour + dt.timedelta(hours=1), float("inf"))], "symbol string, datetime timestamp, close double")
    row = evaluation.promotion(models, predictions, bars).first()
    assert row.common_hours == 2 and row.candidate_mse == float("inf") and not row.promote


def test_newest_arrived_equals_a_search_by_hand():
    from candlewick.operators.arrivals import newest_arrived

    # Made-up arrivals: a long stretch of hours comes only at the end.
    rng = np.random.default_rng(3)
    rank = np.argsort(np.argsort(np.arange(400) + rng.exponential(5, 400) + np.where((np.arange(400) > 150) & (np.arange(400) < 280), 500, 0)))
    places = np.array([p for p in range(400) if (rank[: p + 1] <= rank[p]).sum() >= 24])
    expected = [[q for q in range(p + 1) if rank[q] <= rank[p]][-24:] for p in places]
    assert newest_arrived(rank, places, 24).tolist() == expected
