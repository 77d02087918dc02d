-- needs: clean_bars
SELECT symbol, CAST(datetime AS DATE) AS date, arg_min(open, datetime) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, datetime) AS close, sum(volume) AS volume, count(*) AS bar_count
FROM clean_bars GROUP BY symbol, CAST(datetime AS DATE)
