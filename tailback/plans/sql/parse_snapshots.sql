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
owners AS (
    SELECT url, arg_min(region_name, entry_no) AS region_name FROM feed_regions GROUP BY url
)
SELECT snapshot_id,
    coalesce(region_name, 'unknown_city') AS region_name,
    CASE
        WHEN document IS NOT NULL THEN 'ok'
        WHEN regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') THEN 'empty'
        ELSE 'malformed'
    END AS status,
    if(status = 'ok', coalesce(counts.alerts, 0), NULL) AS alerts,
    if(status = 'ok', coalesce(counts.jams, 0), NULL) AS jams
FROM documents
LEFT JOIN owners USING (url)
LEFT JOIN (
    SELECT snapshot_id,
        count(*) FILTER (kind = 'incident') AS alerts,
        count(*) FILTER (kind = 'jam') AS jams
    FROM records
    GROUP BY snapshot_id
) AS counts USING (snapshot_id)
