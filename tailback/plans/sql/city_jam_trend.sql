WITH dated AS (
    SELECT *, (observed_at AT TIME ZONE 'UTC')::DATE AS obs_date FROM jam_history
),
first_sightings AS (
    SELECT id, city, obs_date FROM dated
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY observed_at, obs_no) = 1
),
calendar AS (
    SELECT unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM dated
),
counts AS (
    SELECT city, obs_date, count(id) AS new_jams
    FROM (FROM (SELECT DISTINCT city FROM first_sightings WHERE city IS NOT NULL), calendar)
    LEFT JOIN first_sightings USING (city, obs_date)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN row_number() OVER days >= 7
        THEN avg(new_jams) OVER (days ROWS 6 PRECEDING) END AS mean_7d,
    new_jams / nullif(lag(new_jams, 7) OVER days, 0) - 1 AS week_change
FROM counts
WINDOW days AS (PARTITION BY city ORDER BY obs_date)
