-- needs: clean_bars
SELECT symbol, count(*) AS n, avg((close - p) * (close - p)) AS mse, avg(abs(close - p)) AS mae,
       100 * avg(abs(close - p) / greatest(abs(close), 1e-7)) AS mape
FROM (SELECT symbol, close, lag(close) OVER (PARTITION BY symbol ORDER BY datetime) AS p
      FROM clean_bars WHERE isfinite(close))
WHERE p IS NOT NULL GROUP BY symbol
