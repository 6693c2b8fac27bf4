WITH messages AS (
    SELECT *, decode(msg_value, 'replace') AS decoded,
        if(encode(decoded) = msg_value AND try(json_type(decoded)) = 'OBJECT', decoded, NULL)
            AS record
    FROM topic_messages
),
published AS (
    SELECT topic,
        CASE WHEN json_type(record, '$.timestamp') LIKE '%INT'
            THEN try_cast(record ->> '$.timestamp' AS BIGINT) END AS pub_millis
    FROM messages
    WHERE topic IN ('incidents', 'jams')
)
SELECT topic,
    make_timestamptz(pub_millis // 3600000 * 3600000000) AS hour_start,
    count(*) AS messages
FROM published
WHERE pub_millis BETWEEN 0 AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')
GROUP BY ALL
