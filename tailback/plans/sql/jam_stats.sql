WITH jams AS (
    SELECT * FROM jam_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
)
SELECT city, road_type,
    count(*) AS jams,
    count(*) FILTER (delay_s < 0) AS blocked_jams,
    avg(speed_kmh) AS mean_speed_kmh,
    sum(length_m)::BIGINT AS total_length_m,
    avg(delay_s) FILTER (delay_s >= 0) AS mean_delay_s,
    median(delay_s::DOUBLE) FILTER (delay_s >= 0) AS median_delay_s,
    max(severity) AS max_severity
FROM jams
GROUP BY city, road_type
