-- needs: topic_messages
SELECT partition, "offset",
  CASE WHEN NOT decodable THEN 'reject' WHEN format = 'hour' THEN 'hour' WHEN format = 'train' THEN 'train' ELSE 'reject' END AS branch,
  CASE WHEN NOT decodable THEN 'undecodable' WHEN format IS NULL THEN 'no_format'
       WHEN format IN ('hour', 'train') THEN NULL ELSE 'unknown_format' END AS reason
FROM topic_messages
