-- needs: forecast_errors
SELECT symbol, model_name, version, n, mse, mae, mape, count(*) OVER (PARTITION BY symbol) AS models
FROM forecast_errors
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY mse, mae, model_name, version) = 1
