WITH jammed AS (
    SELECT DISTINCT city, street,
        hour(observed_at AT TIME ZONE 'UTC')::INT AS day_hour,
        (observed_at AT TIME ZONE 'UTC')::DATE AS obs_date
    FROM jam_history
    WHERE id IS NOT NULL AND city IS NOT NULL AND street IS NOT NULL
),
runs AS (
    SELECT city, street, day_hour, count(*) AS run_days, min(obs_date) AS run_start
    FROM (
        SELECT *, row_number() OVER (PARTITION BY city, street, day_hour ORDER BY obs_date) AS place
        FROM jammed
    )
    GROUP BY city, street, day_hour, obs_date - place::INT
)
SELECT city, street, day_hour,
    sum(run_days)::BIGINT AS jammed_days,
    max(run_days) AS streak_days,
    first(run_start ORDER BY run_days DESC, run_start) AS streak_start
FROM runs
GROUP BY city, street, day_hour
HAVING streak_days >= 3
