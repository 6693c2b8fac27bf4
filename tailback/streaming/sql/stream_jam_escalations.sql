WITH signals AS (
    SELECT *,
        CASE
            WHEN severity <= 2 THEN 'lift'
            WHEN severity >= 4 AND lag(severity) OVER (PARTITION BY id ORDER BY obs_no) >= 4
                THEN 'raise'
        END AS signal
    FROM (SELECT DISTINCT * FROM jam_history WHERE id IS NOT NULL AND severity IS NOT NULL)
),
switches AS (
    FROM signals
    WHERE signal IS NOT NULL
    QUALIFY signal <> lag(signal, 1, 'lift') OVER (PARTITION BY id ORDER BY obs_no)
)
SELECT id, obs_no AS raised_obs_no, observed_at AS raised_at, city, street,
    lead(observed_at) OVER (PARTITION BY id ORDER BY obs_no) AS lifted_at
FROM switches
QUALIFY signal = 'raise'
