WITH incidents AS (
    SELECT * FROM incident_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
),
jams AS (
    SELECT * FROM jam_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
)
SELECT jams.id AS jam_id, jams.city, jams.street, incidents.id AS incident_id, incident_type,
    jams.pub_millis - incidents.pub_millis AS lag_millis
FROM jams LEFT JOIN incidents
    ON incidents.city = jams.city AND incidents.street = jams.street
    AND incident_type IN ('ACCIDENT', 'HAZARD', 'ROAD_CLOSED')
    AND jams.pub_millis::HUGEINT - incidents.pub_millis BETWEEN 0 AND 1800000
QUALIFY row_number() OVER (PARTITION BY jam_id ORDER BY lag_millis, incident_id) = 1
