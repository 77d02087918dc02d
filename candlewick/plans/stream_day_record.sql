-- needs: stream_ingest
WITH keys AS (SELECT DISTINCT symbol, strftime(datetime, '%Y-%m-%d') AS date FROM stream_ingest),
first_docs AS (
  SELECT symbol, date, time, OHLCV FROM stored_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, date, time ORDER BY doc_id) = 1
), base AS (
  SELECT d.symbol, try_strptime(d.date || ' ' || d.time, '%Y-%m-%d %H:%M:%S') AS datetime,
         d.OHLCV.open AS open, d.OHLCV.high AS high, d.OHLCV.low AS low, d.OHLCV.close AS close, d.OHLCV.volume AS volume
  FROM first_docs d JOIN keys k ON d.symbol = k.symbol AND d.date = k.date
  WHERE d.OHLCV.open IS NOT NULL AND d.OHLCV.high IS NOT NULL AND d.OHLCV.low IS NOT NULL
    AND d.OHLCV.close IS NOT NULL AND d.OHLCV.volume IS NOT NULL
), all_bars AS (
  SELECT * FROM base UNION ALL SELECT symbol, datetime, open, high, low, close, volume FROM stream_ingest
)
SELECT symbol, CAST(datetime AS DATE) AS date, arg_min(open, datetime) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, datetime) AS close, sum(volume) AS volume, count(*) AS bar_count
FROM all_bars GROUP BY symbol, CAST(datetime AS DATE)
