WITH first_docs AS (
  SELECT symbol, date, time, OHLCV FROM stored_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, date, time ORDER BY doc_id) = 1
), complete AS (
  SELECT symbol, try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS datetime,
         OHLCV.open AS open, OHLCV.high AS high, OHLCV.low AS low, OHLCV.close AS close, OHLCV.volume AS volume
  FROM first_docs
  WHERE OHLCV.open IS NOT NULL AND OHLCV.high IS NOT NULL AND OHLCV.low IS NOT NULL
    AND OHLCV.close IS NOT NULL AND OHLCV.volume IS NOT NULL
)
SELECT symbol, CAST(datetime AS DATE) AS date, arg_min(open, datetime) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, datetime) AS close, sum(volume) AS volume, count(*) AS bar_count
FROM complete GROUP BY symbol, CAST(datetime AS DATE)
