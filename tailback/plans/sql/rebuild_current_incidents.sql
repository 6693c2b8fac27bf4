WITH incidents AS (
    SELECT *, coords.longitude, coords.latitude FROM incident_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
)
SELECT id, report_by, n_thumbs_up, country, city, incident_type, subtype, street, report_rating,
    reliability, longitude, latitude, pub_millis, additional_info, obs_no, observations
FROM incidents
JOIN (
    SELECT id, count(DISTINCT obs_no) AS observations FROM incident_history GROUP BY id
) USING (id)
