WITH merged AS (
    SELECT * EXCLUDE (obs_no, observed_at)
    FROM (FROM stored_jams UNION ALL BY NAME FROM jam_history)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY update_millis DESC NULLS LAST, obs_no DESC NULLS LAST
    ) = 1
)
SELECT *,
    CASE
        WHEN id NOT IN (SELECT id FROM stored_jams) THEN 'inserted'
        WHEN id IN (SELECT id FROM (FROM merged INTERSECT FROM stored_jams)) THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM merged
