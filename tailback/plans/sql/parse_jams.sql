WITH messages AS (
    SELECT *, decode(msg_value, 'replace') AS decoded,
        if(encode(decoded) = msg_value AND try(json_type(decoded)) = 'OBJECT', decoded, NULL)
            AS record
    FROM topic_messages
)
SELECT msg_partition, msg_offset,
    record ->> '$.id' AS id,
    CASE WHEN json_type(record, '$.severity') LIKE '%INT'
        THEN try_cast(record ->> '$.severity' AS BIGINT) END AS severity,
    record ->> '$.country' AS country,
    record ->> '$.city' AS city,
    CASE WHEN json_type(record, '$.speedKMH') LIKE '%INT'
        THEN try_cast(record ->> '$.speedKMH' AS BIGINT) END AS speed_kmh,
    CASE WHEN json_type(record, '$.length') LIKE '%INT'
        THEN try_cast(record ->> '$.length' AS BIGINT) END AS length_m,
    record ->> '$.roadType' AS road_type,
    CASE WHEN json_type(record, '$.delay') LIKE '%INT'
        THEN try_cast(record ->> '$.delay' AS BIGINT) END AS delay_s,
    record ->> '$.street' AS street,
    CASE WHEN json_type(record, '$.timestamp') LIKE '%INT'
        THEN try_cast(record ->> '$.timestamp' AS BIGINT) END AS pub_millis,
    CASE WHEN json_type(record, '$.updateMillis') LIKE '%INT'
        THEN try_cast(record ->> '$.updateMillis' AS BIGINT) END AS update_millis,
    CASE WHEN json_type(record, '$.speedKMH') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(record ->> '$.speedKMH' AS DOUBLE) END AS speed_exact
FROM messages
WHERE topic = 'jams'
