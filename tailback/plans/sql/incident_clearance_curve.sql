WITH incidents AS (
    SELECT arg_max_null(incident_type, obs_no) AS incident_type,
        (epoch_us(max(observed_at)) - epoch_us(min(observed_at))) // 60000000 AS lasted_minutes,
        max(observed_at) + INTERVAL 15 MINUTE < (SELECT max(observed_at) FROM incident_history)
            AS ended
    FROM incident_history
    WHERE id IS NOT NULL
    GROUP BY id
),
steps AS (
    SELECT incident_type, lasted_minutes,
        sum(count(*)) OVER (PARTITION BY incident_type ORDER BY lasted_minutes DESC)::BIGINT
            AS at_risk,
        count(*) FILTER (ended) AS cleared
    FROM incidents
    GROUP BY incident_type, lasted_minutes
)
SELECT *,
    product(1 - cleared / at_risk) OVER (PARTITION BY incident_type ORDER BY lasted_minutes)
        AS share_left
FROM steps
WHERE cleared > 0
