"""Jobs over the bar store and the prediction store, and the loads that append to them.

The registered jobs return what a load would append without writing, so they
can be inspected and re-run freely; :func:`load_landed_bars`,
:func:`load_intraday_payloads` and :func:`load_predictions` perform the append.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import cleaning, store
from candlewick.plans import bars, payloads
from candlewick.session import scratch_path, use_utc
from candlewick.sources import store as sink
from candlewick.sources.tables import read_table

# The symbol the store lookups are shown for.
LOOKUP_SYMBOL = "VELQ"


def stored_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(use_utc(spark), tables_dir, "stored_bars")


def stored_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(use_utc(spark), tables_dir, "stored_predictions")


def bars_for_symbol(spark: SparkSession, tables_dir: str, symbol: str = LOOKUP_SYMBOL) -> DataFrame:
    """All stored documents of one symbol, unordered, repeats included."""
    return store.documents_for_symbol(stored_bars(spark, tables_dir), symbol)


def bars_for_symbol_day(
    spark: SparkSession, tables_dir: str, symbol: str = LOOKUP_SYMBOL, date: str | None = None
) -> DataFrame:
    """Stored documents of one symbol on one date; by default its latest stored date."""
    docs = stored_bars(spark, tables_dir)
    if date is None:
        return store.documents_on_latest_day(docs, symbol)
    return store.documents_for_symbol_day(docs, symbol, date)


def duplicate_store_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.duplicate_documents(stored_bars(spark, tables_dir))


def nest_bar_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bars reshaped as stored documents with date, time and a nested OHLCV."""
    return store.nest_documents(bars.clean_bars(spark, tables_dir))


def new_bars_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bars whose symbol, date and time the bar store lacks."""
    return store.absent_from_store(bars.clean_bars(spark, tables_dir), stored_bars(spark, tables_dir))


def landed_bars_to_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed bar files into a store beside the stored bars and return the appended documents.

    The new store and the quarantine of invalid rows lie in a folder of this run.
    """
    target = scratch_path(use_utc(spark), "bar-load")
    run = _checkpointed(spark, store.nest_documents(new_bars_only(spark, tables_dir)), "landed-bars")
    sink.append_documents(sink.new_doc_ids(run), f"{target}/store")
    records = read_table(spark, tables_dir, "bar_records")
    sink.append_rows(cleaning.quarantine(records, keep=bars.LANDING_ORDER), f"{target}/quarantine")
    return run


def new_predictions_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the prediction log into an empty store of this run and return what it keeps."""
    log = stored_predictions(spark, tables_dir)
    return load_predictions(spark, log, f"{scratch_path(spark, 'prediction-load')}/store")


def load_landed_bars(
    spark: SparkSession,
    records: DataFrame,
    store_path: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Append landed bars the store lacks as dated documents; quarantine invalid rows.

    ``records`` has the landed-file columns. Returns the appended documents,
    read back from what this run wrote. Running it again on the same input
    appends nothing.
    """
    use_utc(spark)
    current = _current(spark, store_path)
    candidates = _checkpointed(spark, bars.clean_bars_from(records), "landed-candidates")
    if current is None:
        fresh = candidates
    else:
        fresh = store.absent_from_store(candidates, store.on_dates_of(current, candidates))
    docs = sink.new_doc_ids(store.nest_documents(fresh))
    run = _checkpointed(spark, docs, "landed-bars")
    sink.append_documents(run, store_path)
    if quarantine_path is not None:
        sink.append_rows(
            cleaning.quarantine(records, keep=bars.LANDING_ORDER), quarantine_path
        )
    return run


def load_intraday_payloads(
    spark: SparkSession,
    payload_rows: DataFrame,
    store_path: str,
    rejects_path: str | None = None,
) -> DataFrame:
    """Append bars from intraday payloads that the store lacks; record payloads giving none."""
    use_utc(spark)
    current = _current(spark, store_path)
    if current is None:
        current = spark.createDataFrame([], "symbol string, date string, time string")
    fresh = payloads.intraday_new_bars(payload_rows, current)
    docs = sink.new_doc_ids(store.nest_documents(fresh))
    run = _checkpointed(spark, docs, "intraday-bars")
    sink.append_documents(run, store_path)
    if rejects_path is not None:
        sink.append_rows(payloads.payload_rejects(payload_rows), rejects_path)
    return run


def load_predictions(spark: SparkSession, predictions: DataFrame, store_path: str) -> DataFrame:
    """Append prediction records not already stored (whole-record match), partitioned by date."""
    current = _current(spark, store_path)
    distinct = store.distinct_predictions(predictions)
    fresh = distinct if current is None else store.absent_predictions(distinct, current)
    run = _checkpointed(spark, fresh.select("doc_id", *store.PREDICTION_FIELDS), "predictions")
    sink.append_documents(run, store_path)
    return run


def _current(spark: SparkSession, path: str) -> DataFrame | None:
    """The store at ``path``, or None before its first append."""
    try:
        return sink.read_store(spark, path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _checkpointed(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder before it is appended.

    The append and the returned rows then come from the same computation, and
    the rows to append are fixed before the store changes under the read.
    """
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)



def stored_day_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day records built from the bar store itself, one per symbol and date.

    Where racing writers stored a key twice, the earliest document (smallest
    ``doc_id``) counts; documents with a missing OHLCV field are left out.
    """
    from candlewick.operators import aggregates
    from candlewick.streaming.ingest import counted_documents

    return aggregates.day_record(counted_documents(stored_bars(spark, tables_dir)))
