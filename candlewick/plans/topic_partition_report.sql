-- needs: topic_messages
SELECT topic, partition, count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) FILTER (WHERE decodable AND format = 'hour') AS hour_records,
       count(*) FILTER (WHERE decodable AND format = 'train') AS train_records,
       count(*) FILTER (WHERE NOT decodable OR format IS NULL OR format NOT IN ('hour', 'train')) AS rejects,
       count(*) FILTER (WHERE key IS NULL) AS null_keys
FROM topic_messages GROUP BY topic, partition
