-- needs: hour_topic_bars
SELECT symbol, datetime, open, high, low, close, volume,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY datetime) AS INTEGER) AS slot
FROM (SELECT * FROM hour_topic_bars QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY datetime DESC) <= 24)
