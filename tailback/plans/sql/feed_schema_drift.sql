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
SELECT kind,
    member.key AS field_name,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type)
    END AS json_type,
    count(DISTINCT (snapshot_id, item_index)) AS occurrences,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen,
    member.key IN ('id', 'country', 'city', 'street', 'pubMillis') OR CASE kind
        WHEN 'incident' THEN member.key IN (
            'reportBy', 'nThumbsUp', 'type', 'subtype', 'reportRating', 'reliability', 'location',
            'additionalInfo'
        )
        ELSE member.key IN ('severity', 'speedKMH', 'length', 'roadType', 'delay', 'updateMillis')
    END AS is_used
FROM records, json_each(record) AS member
GROUP BY ALL
