-- Each entry of each intraday payload's series, fields found by their stripped names (the last wins).
WITH s AS (
  SELECT payload_id, symbol, market, fetched_at, json_extract(body, '$."Time Series Crypto (60min)"') AS series
  FROM quote_payloads WHERE json_valid(body)
), k AS (
  SELECT payload_id, symbol, market, fetched_at, series,
         unnest(json_keys(series)) AS datetime, unnest(range(len(json_keys(series)))) AS position
  FROM s WHERE json_type(series) = 'OBJECT'
), e AS (
  SELECT *, json_extract(series, '$."' || datetime || '"') AS entry FROM k
)
SELECT payload_id, symbol, market, fetched_at, position, datetime,
  json_extract_string(entry, '$."' || list_filter(json_keys(entry), lambda x: substr(x, 4) = 'open')[-1] || '"') AS open,
  json_extract_string(entry, '$."' || list_filter(json_keys(entry), lambda x: substr(x, 4) = 'high')[-1] || '"') AS high,
  json_extract_string(entry, '$."' || list_filter(json_keys(entry), lambda x: substr(x, 4) = 'low')[-1] || '"') AS low,
  json_extract_string(entry, '$."' || list_filter(json_keys(entry), lambda x: substr(x, 4) = 'close')[-1] || '"') AS close,
  json_extract_string(entry, '$."' || list_filter(json_keys(entry), lambda x: substr(x, 4) = 'volume')[-1] || '"') AS volume
FROM e
