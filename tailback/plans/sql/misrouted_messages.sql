WITH messages AS (
    SELECT *, decode(msg_value, 'replace') AS decoded,
        if(encode(decoded) = msg_value AND try(json_type(decoded)) = 'OBJECT', decoded, NULL)
            AS record
    FROM topic_messages
    WHERE topic IN ('incidents', 'jams')
),
telltales AS (
    SELECT 'incidents' AS home, unnest([
        'reportBy', 'nThumbsUp', 'type', 'subtype', 'reportRating', 'reliability', 'location',
        'additional_info'
    ]) AS member
    UNION ALL
    SELECT 'jams', unnest(['severity', 'speedKMH', 'length', 'roadType', 'delay', 'updateMillis'])
)
SELECT topic, msg_partition, msg_offset, record ->> '$.id' AS id, min(home) AS belongs_on
FROM messages JOIN telltales ON (record ->> member) IS NOT NULL
GROUP BY topic, msg_partition, msg_offset, record
HAVING bool_and(home <> topic)
