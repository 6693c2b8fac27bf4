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
),
latest AS (
    SELECT kind,
        record ->> '$.id' AS id,
        record ->> '$.city' AS city,
        if(kind = 'incident', record ->> '$.type', NULL) AS incident_type,
        count(*) OVER (PARTITION BY kind, id) AS observations
    FROM records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY kind, id ORDER BY fetched_at DESC, snapshot_id DESC, item_index DESC
    ) = 1
)
SELECT kind, city, incident_type, count(*) AS records, sum(observations)::BIGINT AS observations
FROM latest
GROUP BY kind, city, incident_type
