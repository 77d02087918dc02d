SELECT symbol, model_name, datetime, version, predicted_close FROM (
  SELECT symbol, model_name, try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS datetime, version, predicted_close
  FROM stored_predictions WHERE predicted_close IS NOT NULL AND NOT isnan(predicted_close))
QUALIFY row_number() OVER (PARTITION BY symbol, model_name
        ORDER BY datetime DESC NULLS LAST, version DESC, predicted_close DESC) = 1
