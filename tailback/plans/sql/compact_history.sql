WITH sightings AS (
    SELECT 'incident' AS kind, obs_no, observed_at, id,
        coalesce(id, report_by, country, city, incident_type, subtype, street, additional_info)
            IS NULL
        AND coalesce(n_thumbs_up, report_rating, reliability, pub_millis) IS NULL
        AND coalesce(coords.longitude, coords.latitude) IS NULL AS blank
    FROM incident_history
    UNION ALL
    SELECT 'jam', obs_no, observed_at, id,
        coalesce(id, country, city, road_type, street) IS NULL
        AND coalesce(severity, speed_kmh, length_m, delay_s, pub_millis, update_millis) IS NULL
    FROM jam_history
)
SELECT kind,
    (observed_at AT TIME ZONE 'UTC')::DATE AS obs_date,
    count(*) AS rows_in,
    count(*) - count(DISTINCT obs_no) AS repeats_dropped,
    count(DISTINCT obs_no) FILTER (blank) AS blanks_dropped,
    count(DISTINCT obs_no) FILTER (NOT blank) AS rows_kept,
    count(DISTINCT id) AS distinct_ids
FROM sightings
GROUP BY ALL
