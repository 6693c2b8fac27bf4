WITH jams AS (
    SELECT * FROM jam_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
)
SELECT city, severity, count(*) AS jams, coalesce(sum(length_m), 0)::BIGINT AS total_length_m
FROM jams
GROUP BY city, severity
