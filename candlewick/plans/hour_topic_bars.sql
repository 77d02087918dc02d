-- needs: topic_bars
-- Valid bars of hour messages, one per (symbol, datetime): the lowest (partition, offset, position).
SELECT symbol, datetime, open, high, low, close, volume FROM (
  SELECT partition, "offset", position, coalesce(symbol, 'VELQ') AS symbol, @datetime(datetime) AS datetime,
         @measure(open) AS open, @measure(high) AS high, @measure(low) AS low,
         @measure(close) AS close, @measure(volume) AS volume
  FROM topic_bars WHERE format = 'hour')
WHERE datetime IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
  AND close IS NOT NULL AND volume IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, datetime ORDER BY partition, "offset", position) = 1
