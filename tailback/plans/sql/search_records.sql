WITH incidents AS (
    SELECT * FROM incident_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
)
SELECT row_number() OVER (ORDER BY pub_millis DESC, id)::INT AS hit_no,
    id, city, street, subtype, reliability, pub_millis,
    count(*) OVER () AS total_hits
FROM incidents
WHERE incident_type = 'ACCIDENT'
    AND contains(lower(street), 'vía')
    AND pub_millis >= epoch_ms(TIMESTAMP '2024-03-11')
    AND pub_millis < epoch_ms(TIMESTAMP '2024-03-25')
QUALIFY hit_no <= 100
