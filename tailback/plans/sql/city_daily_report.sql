WITH incidents AS (
    SELECT city, (observed_at AT TIME ZONE 'UTC')::DATE AS obs_date, id AS incident_id,
        bool_or(incident_type = 'ACCIDENT') AS accident
    FROM incident_history
    WHERE id IS NOT NULL
    GROUP BY ALL
),
jams AS (
    SELECT city, (observed_at AT TIME ZONE 'UTC')::DATE AS obs_date, id AS jam_id,
        max(severity) AS severity, max(delay_s) AS delay_s
    FROM jam_history
    WHERE id IS NOT NULL
    GROUP BY ALL
)
SELECT city, obs_date,
    count(incident_id) AS incidents,
    count(*) FILTER (accident) AS accidents,
    count(jam_id) AS jams,
    count(*) FILTER (severity >= 4) AS severe_jams,
    sum(greatest(delay_s, 0))::BIGINT AS peak_delay_sum_s
FROM (FROM incidents UNION ALL BY NAME FROM jams)
GROUP BY city, obs_date
