-- Each entry of each daily payload's series, fields picked by their full labels.
WITH s AS (
  SELECT payload_id, symbol, fetched_at, json_extract(body, '$."Time Series (Digital Currency Daily)"') AS series
  FROM daily_payloads WHERE json_valid(body)
), k AS (
  SELECT payload_id, symbol, fetched_at, series, unnest(json_keys(series)) AS date
  FROM s WHERE json_type(series) = 'OBJECT'
), e AS (SELECT *, json_extract(series, '$."' || date || '"') AS entry FROM k)
SELECT payload_id, symbol, fetched_at, date,
  json_extract_string(entry, '$."1a. open (USD)"') AS open,
  json_extract_string(entry, '$."2a. high (USD)"') AS high,
  json_extract_string(entry, '$."3a. low (USD)"') AS low,
  json_extract_string(entry, '$."4a. close (USD)"') AS close,
  json_extract_string(entry, '$."5. volume"') AS volume,
  json_extract_string(entry, '$."6. market cap (USD)"') AS cap
FROM e
