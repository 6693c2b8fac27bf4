WITH incidents AS (
    SELECT * FROM incident_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
)
SELECT (4 - bit_count(grouping(country, city, incident_type, subtype)))::INT AS depth,
    country, city, incident_type, subtype,
    count(*) AS incidents,
    avg(reliability) AS mean_reliability,
    avg(report_rating) AS mean_rating,
    coalesce(sum(n_thumbs_up), 0)::BIGINT AS thumbs_up
FROM incidents
GROUP BY ROLLUP (country, city, incident_type, subtype)
HAVING count(*) > 0
