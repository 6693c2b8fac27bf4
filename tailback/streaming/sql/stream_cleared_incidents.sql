WITH marked AS (
    SELECT *,
        observed_at > lag(observed_at) OVER (PARTITION BY id ORDER BY observed_at)
            + INTERVAL 15 MINUTE AS after_pause
    FROM (SELECT DISTINCT obs_no, id, observed_at, n_thumbs_up FROM incident_history)
    WHERE id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY id ORDER BY observed_at) AS spell
    FROM marked
)
SELECT id,
    min(observed_at) AS first_seen,
    max(observed_at) AS last_seen,
    count(*) AS observations,
    max(n_thumbs_up) AS max_thumbs_up
FROM numbered
GROUP BY id, spell
HAVING last_seen + INTERVAL 15 MINUTE < (SELECT max(observed_at) FROM incident_history)
