SELECT min(doc_id) AS doc_id, symbol, date, time, predicted_close, model_name, version
FROM stored_predictions GROUP BY symbol, date, time, predicted_close, model_name, version
