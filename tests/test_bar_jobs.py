"""Bar jobs against their reference statements, on generated and odd tables."""

import pytest

from candlewick.plans import bars
from helpers import assert_matches_reference

JOBS = [
    ("clean_bars", bars.clean_bars, ["symbol", "datetime"]),
    ("select_close", bars.select_close, ["symbol", "datetime"]),
    ("minmax_fit", bars.minmax_fit, ["symbol"]),
    ("minmax_scale", bars.minmax_scale, ["symbol", "datetime"]),
    ("minmax_scale", bars.vector_to_scalar, ["symbol", "datetime"]),
    ("close_change", bars.close_change, ["symbol", "datetime"]),
    ("true_percent_change", bars.true_percent_change, ["symbol", "datetime"]),
    ("daily_moving_average", bars.daily_moving_average, ["symbol", "datetime"]),
    ("lookback_samples", bars.lookback_samples, ["symbol", "datetime"]),
    ("scaled_close_samples", bars.scaled_close_samples, ["symbol", "datetime"]),
    ("holdout_split", bars.holdout_split, ["symbol", "datetime"]),
    ("three_way_split", bars.three_way_split, ["symbol", "datetime"]),
    ("seeded_shuffle", bars.seeded_shuffle, ["symbol", "datetime"]),
    ("missing_hours", bars.missing_hours, ["symbol", "gap_start"]),
    ("symbol_coverage_summary", bars.symbol_coverage_summary, ["symbol"]),
    ("last_close_baseline_errors", bars.last_close_baseline_errors, ["symbol"]),
    ("day_record", bars.day_record, ["symbol", "date"]),
    ("preview_rows", bars.preview_rows, ["symbol", "datetime"]),
    ("latest_bar_per_symbol", bars.latest_bar_per_symbol, ["symbol"]),
    ("ohlc_consistency_check", bars.ohlc_consistency_check, ["symbol", "datetime"]),
    ("active_symbols_per_day", bars.active_symbols_per_day, ["date"]),
    ("bar_quality_report", bars.bar_quality_report, ["symbol"]),
    ("conflicting_revisions", bars.conflicting_revisions, ["symbol", "datetime"]),
    ("late_arrivals", bars.late_arrivals, ["symbol"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,keys", JOBS, ids=[f"{j[0]}-{j[1].__name__}" for j in JOBS])
def test_job_matches_reference(spark, data_root, scale, name, job, keys):
    tables = f"{data_root}/{scale}"
    assert_matches_reference(job(spark, tables), tables, name, keys)


def test_row_order_and_files_landed_twice_change_nothing(spark, data_root, workdir):
    from pyspark.sql import functions as F

    tables = f"{data_root}/sf0.001"
    records = spark.read.parquet(f"{tables}/bar_records.parquet")
    twice = records.unionByName(records).orderBy(F.rand(3)).repartition(5)
    twice.write.parquet(f"{workdir}/bar_records.parquet")
    for job in (bars.clean_bars, bars.day_record):
        base = sorted(map(tuple, job(spark, tables).collect()))
        again = sorted(map(tuple, job(spark, workdir).collect()))
        assert again == base
