WITH marked AS (
    SELECT *, [severity, speed_kmh, length_m, delay_s] AS readings,
        readings IS DISTINCT FROM lag(readings) OVER (PARTITION BY id ORDER BY observed_at, obs_no)
            AS opens
    FROM (SELECT DISTINCT * FROM jam_history WHERE id IS NOT NULL)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY observed_at, obs_no)::INT AS version_no
    FROM marked
)
SELECT id, version_no, severity, speed_kmh, length_m, delay_s,
    min(observed_at) AS valid_from,
    lead(min(observed_at)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
    count(*) AS observations
FROM numbered
GROUP BY id, version_no, severity, speed_kmh, length_m, delay_s
