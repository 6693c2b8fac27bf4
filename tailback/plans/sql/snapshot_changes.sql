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
listed AS (
    SELECT snapshot_id AS listed_in, kind, record ->> '$.id' AS id FROM records WHERE id IS NOT NULL
),
steps AS (
    SELECT snapshot_id, fetched_at, lag(snapshot_id) OVER polls AS previous_snapshot_id
    FROM documents
    WHERE document IS NOT NULL
    WINDOW polls AS (PARTITION BY url ORDER BY fetched_at, snapshot_id)
    QUALIFY fetched_at <= lag(fetched_at) OVER polls + INTERVAL 60 SECOND
),
later AS (SELECT steps.*, kind, id FROM steps JOIN listed ON listed_in = snapshot_id),
earlier AS (SELECT steps.*, kind, id FROM steps JOIN listed ON listed_in = previous_snapshot_id)
SELECT snapshot_id, kind, id, 'appeared' AS change_type, fetched_at, previous_snapshot_id
FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT snapshot_id, kind, id, 'cleared', fetched_at, previous_snapshot_id
FROM (FROM earlier EXCEPT FROM later)
