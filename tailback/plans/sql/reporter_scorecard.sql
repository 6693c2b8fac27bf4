WITH incidents AS (
    SELECT * FROM incident_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
),
homes AS (
    SELECT report_by, city AS home_city FROM incidents
    WHERE city IS NOT NULL
    GROUP BY report_by, city
    QUALIFY row_number() OVER (PARTITION BY report_by ORDER BY count(*) DESC, city) = 1
)
SELECT report_by,
    count(*) AS reports,
    count(*) FILTER (n_thumbs_up > 0) AS confirmed,
    avg(reliability) AS mean_reliability,
    home_city,
    rank() OVER (ORDER BY count(*) DESC) AS activity_rank
FROM incidents LEFT JOIN homes USING (report_by)
WHERE report_by IS NOT NULL
GROUP BY report_by, home_city
