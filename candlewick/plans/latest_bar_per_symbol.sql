-- needs: clean_bars
SELECT symbol, max(datetime) AS datetime, arg_max(open, datetime) AS open, arg_max(high, datetime) AS high,
       arg_max(low, datetime) AS low, arg_max(close, datetime) AS close, arg_max(volume, datetime) AS volume,
       count(*) AS bars
FROM clean_bars GROUP BY symbol
