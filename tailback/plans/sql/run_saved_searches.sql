WITH incidents AS (SELECT DISTINCT * FROM incident_history),
jams AS (SELECT DISTINCT * FROM jam_history),
current_incidents AS (
    FROM incidents WHERE id IS NOT NULL QUALIFY obs_no = max(obs_no) OVER (PARTITION BY id)
),
current_jams AS (
    FROM jams WHERE id IS NOT NULL QUALIFY obs_no = max(obs_no) OVER (PARTITION BY id)
),
hits AS (
    SELECT 'crawling' AS search_name, *,
        row_number() OVER (ORDER BY delay_s DESC NULLS LAST, obs_no) AS hit_no
    FROM current_jams
    WHERE severity >= 4 AND speed_kmh < 15 AND road_type IS DISTINCT FROM '1'
    UNION ALL BY NAME
    SELECT 'blocked' AS search_name, *, row_number() OVER (ORDER BY observed_at, obs_no) AS hit_no
    FROM jams
    WHERE delay_s < 0 AND observed_at::DATE BETWEEN DATE '2024-03-11' AND DATE '2024-03-24'
    UNION ALL BY NAME
    SELECT 'notes' AS search_name, *,
        row_number() OVER (ORDER BY observed_at DESC, obs_no) AS hit_no
    FROM incidents
    WHERE regexp_matches(lower(additional_info), 'tow truck|flyover')
    UNION ALL BY NAME
    SELECT 'unnamed' AS search_name, *,
        row_number() OVER (ORDER BY pub_millis DESC NULLS LAST, obs_no) AS hit_no
    FROM current_incidents
    WHERE coalesce(street, '') = ''
        AND coords.longitude BETWEEN -32 AND -31 AND coords.latitude BETWEEN -28 AND -27
)
SELECT search_name, hit_no, obs_no, id, observed_at, city, street FROM hits
