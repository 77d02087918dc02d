-- Each topic record with its text (null unless valid UTF-8), whether it decodes, its format and key symbol.
WITH t AS (SELECT topic, partition, "offset", key, value, try(decode(value)) AS text FROM topic_records)
SELECT topic, partition, "offset", key, value, text,
       CASE WHEN text IS NOT NULL AND json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END AS decodable,
       CASE WHEN text IS NOT NULL AND json_valid(text)
            THEN CASE WHEN json_type(text) = 'OBJECT' THEN json_extract_string(text, '$.format') END END AS format,
       try(decode(key)) AS symbol
FROM t
