"""Shapes of physical plans that the design for scale relies on."""

import contextlib
import io

import pytest

from candlewick.plans import bars, evaluation, payloads, store, topic


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_deduplication_combines_resends_before_the_shuffle(spark, sf001):
    text = plan_text(bars.clean_bars(spark, sf001))
    assert "partial_min_by" in text
    tree = text.split("\n\n")[0]
    assert tree.count("Exchange") == 1
    aggregates = [i for i, line in enumerate(tree.splitlines()) if "Aggregate (" in line]
    exchange = next(i for i, line in enumerate(tree.splitlines()) if "Exchange (" in line)
    assert len(aggregates) == 2 and aggregates[0] < exchange < aggregates[1]


def test_flagship_query_shuffles_twice(spark, sf001):
    tree = plan_text(bars.scaled_close_samples(spark, sf001)).split("\n\n")[0]
    assert tree.count("Exchange") == 2


def test_arrivals_are_shuffled_with_one_copy_of_their_order(spark, sf001):
    text = plan_text(bars.point_in_time_samples(spark, sf001))
    assert text.split("\n\n")[0].count("Exchange") == 2
    assert "Functions [1]: [partial_min(" in text


def test_symbol_filter_reaches_the_scan(spark, sf001):
    text = plan_text(store.bars_for_symbol(spark, sf001))
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,VELQ)]" in text


def test_scans_read_only_the_columns_they_need(spark, sf001):
    text = plan_text(payloads.latest_closed_bar(spark, sf001))
    assert "ReadSchema: struct<payload_id:bigint,symbol:string,body:string>" in text


@pytest.mark.parametrize(
    "job",
    [
        bars.clean_bars, bars.scaled_close_samples, bars.conflicting_revisions, store.new_bars_only,
        store.landed_bars_to_store, payloads.intraday_payload_ingest, payloads.daily_vs_hourly_reconcile,
        topic.history_training_samples, evaluation.forecast_errors, evaluation.forecast_move_screen,
        evaluation.promote_if_better, evaluation.unscale_prediction, evaluation.model_leaderboard,
    ],
    ids=lambda j: j.__name__,
)
def test_no_pairwise_joins(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
