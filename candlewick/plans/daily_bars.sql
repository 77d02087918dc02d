-- needs: daily_entries
SELECT symbol, date, open, high, low, close, volume, cap FROM (
  SELECT payload_id, symbol, fetched_at,
         CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS date,
         @measure(open) AS open, @measure(high) AS high, @measure(low) AS low,
         @measure(close) AS close, @measure(volume) AS volume, @measure(cap) AS cap
  FROM daily_entries)
WHERE symbol IS NOT NULL AND date IS NOT NULL
  AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
  AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
  AND volume IS NOT NULL AND NOT isnan(volume) AND cap IS NOT NULL AND NOT isnan(cap)
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at, payload_id) = 1
