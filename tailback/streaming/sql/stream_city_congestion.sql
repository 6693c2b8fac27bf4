SELECT city,
    time_bucket(INTERVAL 15 MINUTE, observed_at) - to_minutes(head_start) AS window_start,
    count(*) AS observations,
    count(*) FILTER (severity >= 4) AS severe_observations,
    avg(speed_kmh) AS mean_speed_kmh,
    max(delay_s) FILTER (delay_s >= 0) AS max_delay_s
FROM (SELECT DISTINCT * FROM jam_history), unnest([0, 15, 30, 45]) AS starts (head_start)
WHERE id IS NOT NULL AND city IS NOT NULL
GROUP BY ALL
