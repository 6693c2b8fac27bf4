WITH messages AS (
    SELECT *, decode(msg_value, 'replace') AS decoded,
        if(encode(decoded) = msg_value AND try(json_type(decoded)) = 'OBJECT', decoded, NULL)
            AS record
    FROM topic_messages
    WHERE topic IN ('incidents', 'jams')
),
records AS (
    SELECT topic, produced_at, record ->> '$.id' AS id, record ->> '$.city' AS city,
        record ->> '$.street' AS street,
        CASE WHEN topic = 'jams' AND json_type(record, '$.delay') LIKE '%INT'
            THEN try_cast(record ->> '$.delay' AS BIGINT) END AS delay_s
    FROM messages
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY topic, id ORDER BY msg_offset DESC, msg_partition DESC
    ) = 1
),
cities AS (
    SELECT city, count(*) FILTER (topic = 'incidents') AS incidents,
        count(*) FILTER (topic = 'jams') AS jams, max(produced_at) AS last_seen,
        avg(delay_s) FILTER (delay_s >= 0) AS mean_delay_s
    FROM records
    GROUP BY city
),
worst AS (
    SELECT city, street AS worst_street, sum(delay_s)::BIGINT AS worst_delay_s
    FROM records
    WHERE street IS NOT NULL AND delay_s > 0
    GROUP BY city, street
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY worst_delay_s DESC, street) = 1
)
FROM cities LEFT JOIN worst USING (city)
