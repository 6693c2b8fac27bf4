WITH messages AS (
    SELECT *, decode(msg_value, 'replace') AS decoded,
        if(encode(decoded) = msg_value AND try(json_type(decoded)) = 'OBJECT', decoded, NULL)
            AS record
    FROM topic_messages
    WHERE topic IN ('incidents', 'jams')
),
writes AS (
    SELECT topic, msg_offset, msg_partition, record ->> '$.id' AS id,
        record ->> '$.city' AS city, record ->> '$.street' AS street,
        CASE WHEN topic = 'jams' AND json_type(record, '$.severity') LIKE '%INT'
            THEN try_cast(record ->> '$.severity' AS BIGINT) END AS severity,
        CASE WHEN json_type(record, '$.timestamp') LIKE '%INT'
            THEN try_cast(record ->> '$.timestamp' AS BIGINT) END AS pub_millis
    FROM messages
    UNION ALL BY NAME
    SELECT 'incidents' AS topic, id, city, street, pub_millis FROM stored_incidents
    UNION ALL BY NAME
    SELECT 'jams' AS topic, id, city, street, severity, pub_millis FROM stored_jams
),
records AS (
    FROM writes WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY topic, id ORDER BY msg_offset DESC NULLS LAST, msg_partition DESC
    ) = 1
)
SELECT city, street, count(*) FILTER (topic = 'incidents') AS incidents,
    count(*) FILTER (topic = 'jams') AS jams, max(severity) AS max_severity,
    max(pub_millis) AS newest_pub_millis
FROM records
GROUP BY city, street
