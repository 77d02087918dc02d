SELECT symbol, date, time, count(*) AS n_docs, count(DISTINCT OHLCV.close) AS n_close_values, min(doc_id) AS first_doc_id
FROM stored_bars GROUP BY symbol, date, time HAVING count(*) >= 2
