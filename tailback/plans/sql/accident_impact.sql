WITH incidents AS (
    SELECT * FROM incident_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
),
readings AS (
    SELECT DISTINCT obs_no, city, street, observed_at, delay_s FROM jam_history WHERE delay_s >= 0
),
around AS (
    SELECT id, delay_s,
        epoch_us(readings.observed_at) - pub_millis::HUGEINT * 1000 AS micros_after,
        micros_after >= -3600000000 AND micros_after < 0 AS is_before,
        micros_after >= 0 AND micros_after < 3600000000 AS is_after
    FROM incidents LEFT JOIN readings USING (city, street)
    WHERE incident_type = 'ACCIDENT'
)
SELECT id,
    count(*) FILTER (is_before) AS readings_before,
    count(*) FILTER (is_after) AS readings_after,
    avg(delay_s) FILTER (is_before) AS mean_delay_before_s,
    avg(delay_s) FILTER (is_after) AS mean_delay_after_s
FROM around
GROUP BY id
