-- needs: clean_bars
SELECT symbol, datetime, close,
       CASE WHEN p <> 0 THEN 100 * (close - p) / p END AS pct_change
FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY datetime) AS p FROM clean_bars)
