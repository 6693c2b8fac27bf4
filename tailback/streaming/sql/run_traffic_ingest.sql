WITH messages AS (
    SELECT *, decode(msg_value, 'replace') AS decoded,
        if(encode(decoded) = msg_value AND try(json_type(decoded)) = 'OBJECT', decoded, NULL)
            AS record
    FROM topic_messages
),
ids AS (
    SELECT topic, id, count(*) FILTER (NOT saved) AS sent, bool_or(saved) AS saved
    FROM (
        SELECT topic, record ->> '$.id' AS id, false AS saved FROM messages
        UNION ALL
        SELECT 'incidents', id, true FROM stored_incidents
        UNION ALL
        SELECT 'jams', id, true FROM stored_jams
    )
    GROUP BY topic, id
)
SELECT topic,
    coalesce(sum(sent), 0)::BIGINT AS history_rows,
    coalesce(sum(sent) FILTER (id IS NULL), 0)::BIGINT AS rejected_rows,
    count(id) AS keyed_rows,
    count(id) FILTER (NOT saved) AS inserted_ids,
    count(id) FILTER (saved AND sent > 0) AS replaced_ids
FROM unnest(['incidents', 'jams']) AS topics (topic) LEFT JOIN ids USING (topic)
GROUP BY topic
