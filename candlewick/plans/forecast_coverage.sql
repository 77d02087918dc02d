-- needs: forecasts, clean_bars
SELECT f.symbol, f.model_name, f.version, count(*) AS forecasts, count(b.close) AS scored,
       count(*) - count(b.close) AS unscored, min(f.datetime) AS first_hour, max(f.datetime) AS last_hour
FROM forecasts f
LEFT JOIN (SELECT symbol, datetime, close FROM clean_bars WHERE isfinite(close)) b
  ON f.symbol = b.symbol AND f.datetime = b.datetime
GROUP BY f.symbol, f.model_name, f.version
