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
),
counts AS (
    SELECT snapshot_id,
        count(*) FILTER (kind = 'incident') AS incidents,
        count(*) FILTER (kind = 'jam') AS jams
    FROM records
    GROUP BY snapshot_id
)
SELECT coalesce(owners.region_name, 'unknown_city') AS region_name,
    count(*) AS snapshots,
    count(*) - count(document) AS rejected,
    coalesce(sum(incidents), 0)::BIGINT AS incident_messages,
    coalesce(sum(jams), 0)::BIGINT AS jam_messages,
    max(fetched_at) FILTER (document IS NOT NULL) AS last_accepted_at
FROM documents LEFT JOIN owners USING (url) LEFT JOIN counts USING (snapshot_id)
GROUP BY ALL
