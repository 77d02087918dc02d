-- needs: clean_bars
SELECT symbol, datetime, close,
       (close - lag(close) OVER (PARTITION BY symbol ORDER BY datetime)) / 100 AS percent_change_close
FROM clean_bars
