WITH messages AS (
    SELECT *, decode(msg_value, 'replace') AS decoded,
        if(encode(decoded) = msg_value AND try(json_type(decoded)) = 'OBJECT', decoded, NULL)
            AS record
    FROM topic_messages
)
SELECT topic, msg_partition, msg_offset,
    record ->> '$.id' AS id,
    id IS NOT NULL AND row_number() OVER (
        PARTITION BY topic, id ORDER BY msg_offset DESC, msg_partition DESC
    ) = 1 AS is_current
FROM messages
WHERE topic IN ('incidents', 'jams')
