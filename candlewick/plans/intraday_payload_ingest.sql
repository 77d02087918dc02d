-- needs: intraday_entries
WITH typed AS (
  SELECT payload_id, symbol, fetched_at, position, @datetime(datetime) AS datetime,
         @measure(open) AS open, @measure(high) AS high, @measure(low) AS low,
         @measure(close) AS close, @measure(volume) AS volume
  FROM intraday_entries WHERE market = 'USD' AND symbol IS NOT NULL
), firsts AS (
  SELECT * FROM typed
  WHERE datetime IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND volume IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, datetime ORDER BY fetched_at, payload_id, position) = 1
)
SELECT symbol, datetime, open, high, low, close, volume FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM stored_bars s WHERE s.symbol = f.symbol
                  AND s.date = strftime(f.datetime, '%Y-%m-%d') AND s.time = strftime(f.datetime, '%H:%M:%S'))
