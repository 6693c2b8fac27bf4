WITH documents AS (
    SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS document
    FROM feed_snapshots
),
records AS (
    SELECT snapshot_id, url, fetched_at, kind, item.key::INT AS item_index, item.value AS record
    FROM documents,
        (VALUES ('incident', '$.alerts'), ('jam', '$.jams')) AS arrays (kind, path),
        json_each(document -> arrays.path) AS item
    WHERE json_type(document, arrays.path) = 'ARRAY' AND item.type = 'OBJECT'
)
SELECT snapshot_id, item_index, fetched_at,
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
    CASE WHEN json_type(record, '$.location.x') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(record ->> '$.location.x' AS DOUBLE) END AS longitude,
    CASE WHEN json_type(record, '$.location.y') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(record ->> '$.location.y' AS DOUBLE) END AS latitude,
    CASE WHEN json_type(record, '$.pubMillis') LIKE '%INT'
        THEN try_cast(record ->> '$.pubMillis' AS BIGINT) END AS pub_millis,
    record ->> '$.additionalInfo' AS additional_info
FROM records
WHERE kind = 'incident'
