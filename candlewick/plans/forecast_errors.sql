-- needs: scored_forecasts
SELECT symbol, model_name, version, count(*) AS n, avg(e * e) AS mse, avg(abs(e)) AS mae,
       100 * avg(abs(e) / greatest(abs(close), 1e-7)) AS mape
FROM scored_forecasts GROUP BY symbol, model_name, version
