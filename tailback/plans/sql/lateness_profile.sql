WITH arrivals AS (
    SELECT 'incident' AS kind, obs_no, epoch_us(observed_at) AS micros FROM incident_history
    UNION
    SELECT 'jam', obs_no, epoch_us(observed_at) FROM jam_history
),
trailing_by AS (
    SELECT kind, max(micros) OVER (PARTITION BY kind ORDER BY obs_no) - micros AS lateness
    FROM arrivals
)
SELECT kind, wait_minutes,
    count(*) AS total_rows,
    count(*) FILTER (lateness > wait_minutes::BIGINT * 60000000) AS late_rows,
    late_rows / total_rows AS late_share
FROM trailing_by, unnest([0, 5, 30, 120, 1440]) AS waits (wait_minutes)
GROUP BY kind, wait_minutes
