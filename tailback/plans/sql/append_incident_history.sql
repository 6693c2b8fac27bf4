WITH messages AS (
    SELECT *, decode(msg_value, 'replace') AS decoded,
        if(encode(decoded) = msg_value AND try(json_type(decoded)) = 'OBJECT', decoded, NULL)
            AS record
    FROM topic_messages
)
SELECT msg_partition, msg_offset,
    record ->> '$.id' AS id,
    record ->> '$.reportBy' AS report_by,
    CASE WHEN json_type(record, '$.nThumbsUp') LIKE '%INT'
        THEN try_cast(record ->> '$.nThumbsUp' AS BIGINT) END AS n_thumbs_up,
    record ->> '$.country' AS country,
    record ->> '$.city' AS city,
    record ->> '$.type' AS incident_type,
    record ->> '$.subtype' AS subtype,
    record ->> '$.street' AS street,
    CASE WHEN json_type(record, '$.reportRating') LIKE '%INT'
        THEN try_cast(record ->> '$.reportRating' AS BIGINT) END AS report_rating,
    CASE WHEN json_type(record, '$.reliability') LIKE '%INT'
        THEN try_cast(record ->> '$.reliability' AS BIGINT) END AS reliability,
    CASE WHEN json_type(record, '$.location.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(record ->> '$.location.longitude' AS DOUBLE) END AS longitude,
    CASE WHEN json_type(record, '$.location.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(record ->> '$.location.latitude' AS DOUBLE) END AS latitude,
    CASE WHEN json_type(record, '$.timestamp') LIKE '%INT'
        THEN try_cast(record ->> '$.timestamp' AS BIGINT) END AS pub_millis,
    record ->> '$.additional_info' AS additional_info
FROM messages
WHERE topic = 'incidents'
