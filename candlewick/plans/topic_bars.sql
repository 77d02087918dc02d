-- needs: topic_messages
WITH d AS (
  SELECT partition, "offset", format, symbol, json_extract(text, '$.data') AS data
  FROM topic_messages WHERE decodable
), l AS (
  SELECT partition, "offset", format, symbol,
         CASE json_type(data) WHEN 'OBJECT' THEN [data] WHEN 'ARRAY' THEN json_extract(data, '$[*]') ELSE [] END AS items
  FROM d
), e AS (
  SELECT partition, "offset", format, symbol, unnest(items) AS bar, unnest(range(len(items))) AS position FROM l
)
SELECT partition, "offset", CAST(position AS INTEGER) AS position, format, symbol,
       json_extract_string(bar, '$.datetime') AS datetime, json_extract_string(bar, '$.open') AS open,
       json_extract_string(bar, '$.high') AS high, json_extract_string(bar, '$.low') AS low,
       json_extract_string(bar, '$.close') AS close, json_extract_string(bar, '$.volume') AS volume
FROM e WHERE json_type(bar) = 'OBJECT'
