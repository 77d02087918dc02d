-- needs: clean_bars
SELECT symbol, datetime, close,
       CASE WHEN count(close) OVER f = 24 THEN avg(close) OVER f END AS ma_24
FROM clean_bars
WINDOW f AS (PARTITION BY symbol ORDER BY datetime ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
