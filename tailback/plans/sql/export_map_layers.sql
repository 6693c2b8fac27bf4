WITH documents AS (
    SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS document
    FROM feed_snapshots
),
records AS (
    SELECT snapshot_id, fetched_at, kind, item.key::INT AS item_index, item.value AS record,
        item.value ->> '$.id' AS id
    FROM documents,
        (VALUES ('incident', '$.alerts'), ('jam', '$.jams')) AS arrays (kind, path),
        json_each(document -> arrays.path) AS item
    WHERE json_type(document, arrays.path) = 'ARRAY' AND item.type = 'OBJECT'
),
latest AS (
    SELECT kind, id, fetched_at,
        list_transform(
            if(kind = 'jam', json_extract(record, '$.path[*]'), [json_extract(record, '$.location')]),
            lambda point: CASE
                WHEN json_type(point, '$.x') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    AND json_type(point, '$.y') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN {x: try_cast(point ->> '$.x' AS DOUBLE), y: try_cast(point ->> '$.y' AS DOUBLE)}
            END
        ) AS points
    FROM records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY kind, id ORDER BY fetched_at DESC, snapshot_id DESC, item_index DESC
    ) = 1
),
shapes AS (
    SELECT kind, id, if(kind = 'jam', 'LineString', 'Point') AS geometry_type,
        len(points)::INT AS vertices, points[1].x AS longitude, points[1].y AS latitude,
        coalesce(list_sum(list_transform(range(1, len(points)), lambda n:
            2 * 6371000 * asin(sqrt(least(1,
                pow(sin(radians(points[n + 1].y - points[n].y) / 2), 2)
                + cos(radians(points[n].y)) * cos(radians(points[n + 1].y))
                    * pow(sin(radians(points[n + 1].x - points[n].x) / 2), 2)
            )))
        )), 0) AS line_m
    FROM latest
    WHERE len(points) >= if(kind = 'jam', 2, 1) AND len(points) = len(list_filter(
        points, lambda p: abs(p.x) <= 180 AND abs(p.y) <= 90 AND (p.x <> 0 OR p.y <> 0)
    ))
)
SELECT kind, id, fetched_at, geometry_type, vertices, longitude, latitude, line_m
FROM latest LEFT JOIN shapes USING (kind, id)
