WITH messages AS (
    SELECT *,
        lag(msg_value) OVER (PARTITION BY topic, msg_key ORDER BY msg_offset, msg_partition)
            AS previous_value
    FROM topic_messages
)
SELECT topic,
    time_bucket(INTERVAL 1 HOUR, produced_at) AS hour_start,
    count(*) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(DISTINCT msg_key) AS distinct_keys,
    count(msg_key) FILTER (msg_value = previous_value) AS unchanged
FROM messages
GROUP BY ALL
