WITH incidents AS (
    SELECT *, coords.longitude, coords.latitude FROM incident_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
),
jams AS (
    SELECT * FROM jam_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
),
kept_incidents AS (
    SELECT * EXCLUDE (coords), coords['longitude'] AS longitude, coords['latitude'] AS latitude
    FROM stored_incidents
),
compared AS (
    SELECT 'incident' AS kind, h.id AS seen_id, k.id AS kept_id, concat_ws(',',
        if(h.additional_info IS DISTINCT FROM k.additional_info, 'additional_info', NULL),
        if(h.city IS DISTINCT FROM k.city, 'city', NULL),
        if(h.country IS DISTINCT FROM k.country, 'country', NULL),
        if(h.incident_type IS DISTINCT FROM k.incident_type, 'incident_type', NULL),
        if(h.latitude IS DISTINCT FROM k.latitude, 'latitude', NULL),
        if(h.longitude IS DISTINCT FROM k.longitude, 'longitude', NULL),
        if(h.n_thumbs_up IS DISTINCT FROM k.n_thumbs_up, 'n_thumbs_up', NULL),
        if(h.pub_millis IS DISTINCT FROM k.pub_millis, 'pub_millis', NULL),
        if(h.reliability IS DISTINCT FROM k.reliability, 'reliability', NULL),
        if(h.report_by IS DISTINCT FROM k.report_by, 'report_by', NULL),
        if(h.report_rating IS DISTINCT FROM k.report_rating, 'report_rating', NULL),
        if(h.street IS DISTINCT FROM k.street, 'street', NULL),
        if(h.subtype IS DISTINCT FROM k.subtype, 'subtype', NULL)
    ) AS fields
    FROM incidents AS h FULL JOIN kept_incidents AS k ON h.id = k.id
    UNION ALL
    SELECT 'jam', h.id, k.id, concat_ws(',',
        if(h.city IS DISTINCT FROM k.city, 'city', NULL),
        if(h.country IS DISTINCT FROM k.country, 'country', NULL),
        if(h.delay_s IS DISTINCT FROM k.delay_s, 'delay_s', NULL),
        if(h.length_m IS DISTINCT FROM k.length_m, 'length_m', NULL),
        if(h.pub_millis IS DISTINCT FROM k.pub_millis, 'pub_millis', NULL),
        if(h.road_type IS DISTINCT FROM k.road_type, 'road_type', NULL),
        if(h.severity IS DISTINCT FROM k.severity, 'severity', NULL),
        if(h.speed_kmh IS DISTINCT FROM k.speed_kmh, 'speed_kmh', NULL),
        if(h.street IS DISTINCT FROM k.street, 'street', NULL),
        if(h.update_millis IS DISTINCT FROM k.update_millis, 'update_millis', NULL)
    )
    FROM jams AS h FULL JOIN stored_jams AS k ON h.id = k.id
)
SELECT kind,
    coalesce(seen_id, kept_id) AS id,
    CASE
        WHEN kept_id IS NULL THEN 'missing'
        WHEN seen_id IS NULL THEN 'orphan'
        ELSE 'different'
    END AS status,
    if(status = 'different', fields, NULL) AS differing_fields
FROM compared
WHERE status <> 'different' OR fields <> ''
