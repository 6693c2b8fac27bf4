WITH messages AS (
    SELECT *, decode(msg_value, 'replace') AS decoded,
        if(encode(decoded) = msg_value AND try(json_type(decoded)) = 'OBJECT', decoded, NULL)
            AS record
    FROM topic_messages
)
SELECT topic, msg_partition, msg_offset,
    CASE
        WHEN topic NOT IN ('incidents', 'jams') THEN 'unknown_topic'
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN record IS NULL THEN 'malformed'
        WHEN (record ->> '$.id') IS NULL THEN 'no_id'
        WHEN msg_key IS DISTINCT FROM encode(record ->> '$.id') THEN 'key_mismatch'
    END AS reason,
    octet_length(msg_value) AS value_bytes
FROM messages
WHERE reason IS NOT NULL
