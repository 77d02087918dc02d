WITH s AS (
  SELECT snapshot_id, symbol, json_extract(body, '$.cached_data') AS cd FROM cache_snapshots WHERE json_valid(body)
), e AS (
  SELECT snapshot_id, symbol, unnest(json_extract(cd, '$[*]')) AS bar, unnest(range(CAST(json_array_length(cd) AS BIGINT))) AS position
  FROM s WHERE json_type(cd) = 'ARRAY'
)
SELECT snapshot_id, symbol, CAST(position AS INTEGER) AS position,
       json_extract_string(bar, '$.datetime') AS datetime, json_extract_string(bar, '$.open') AS open,
       json_extract_string(bar, '$.high') AS high, json_extract_string(bar, '$.low') AS low,
       json_extract_string(bar, '$.close') AS close, json_extract_string(bar, '$.volume') AS volume
FROM e WHERE json_type(bar) = 'OBJECT'
