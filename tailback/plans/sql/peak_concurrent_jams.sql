WITH spans AS (
    SELECT arg_max_null(city, obs_no) AS city,
        min(observed_at) AS first_seen,
        max(observed_at) AS last_seen,
        coalesce(max(length_m), 0) AS length_m
    FROM jam_history
    WHERE id IS NOT NULL
    GROUP BY id
),
instants AS (
    SELECT DISTINCT city, count(*) OVER (PARTITION BY city) AS jams, first_seen AS peak_at
    FROM spans
)
SELECT city, jams, count(*) AS peak_jams, peak_at, sum(length_m)::BIGINT AS peak_length_m
FROM instants JOIN spans USING (city)
WHERE peak_at BETWEEN first_seen AND last_seen
GROUP BY city, jams, peak_at
QUALIFY row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, peak_at) = 1
