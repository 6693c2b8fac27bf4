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
    CASE WHEN json_type(record, '$.severity') LIKE '%INT'
        THEN try_cast(record ->> '$.severity' AS BIGINT) END AS severity,
    record ->> '$.country' AS country,
    record ->> '$.city' AS city,
    CASE WHEN json_type(record, '$.speedKMH') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(record ->> '$.speedKMH' AS DOUBLE) END AS speed_kmh,
    CASE WHEN json_type(record, '$.length') LIKE '%INT'
        THEN try_cast(record ->> '$.length' AS BIGINT) END AS length_m,
    record ->> '$.roadType' AS road_type,
    CASE WHEN json_type(record, '$.delay') LIKE '%INT'
        THEN try_cast(record ->> '$.delay' AS BIGINT) END AS delay_s,
    record ->> '$.street' AS street,
    CASE WHEN json_type(record, '$.pubMillis') LIKE '%INT'
        THEN try_cast(record ->> '$.pubMillis' AS BIGINT) END AS pub_millis,
    CASE WHEN json_type(record, '$.updateMillis') LIKE '%INT'
        THEN try_cast(record ->> '$.updateMillis' AS BIGINT) END AS update_millis
FROM records
WHERE kind = 'jam'
