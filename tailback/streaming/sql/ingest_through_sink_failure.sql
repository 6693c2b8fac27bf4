WITH messages AS (
    SELECT *, decode(msg_value, 'replace') AS decoded,
        if(encode(decoded) = msg_value AND try(json_type(decoded)) = 'OBJECT', decoded, NULL)
            AS record
    FROM topic_messages
)
SELECT topic, id,
    count(*) AS history_rows,
    if(id IS NULL, NULL, max(msg_offset)) AS kept_offset,
    if(id IS NULL, NULL, max([msg_offset, msg_partition])[2]) AS kept_partition
FROM (SELECT *, record ->> '$.id' AS id FROM messages)
WHERE topic IN ('incidents', 'jams')
GROUP BY topic, id
