SELECT accident.id AS incident_id,
    count(DISTINCT jam.id) AS jams,
    min(jam.observed_at) AS first_jam_at,
    max(jam.severity) AS max_severity
FROM incident_history AS accident JOIN jam_history AS jam USING (city, street)
WHERE accident.incident_type = 'ACCIDENT' AND accident.id IS NOT NULL AND jam.id IS NOT NULL
    AND jam.observed_at BETWEEN accident.observed_at AND accident.observed_at + INTERVAL 10 MINUTE
GROUP BY accident.id
