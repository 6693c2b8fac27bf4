WITH delayed AS (SELECT DISTINCT * FROM jam_history WHERE delay_s >= 0),
leaders AS (
    SELECT city AS leader FROM delayed WHERE city IS NOT NULL
    GROUP BY city ORDER BY count(*) DESC, city LIMIT 5
),
jams AS (
    FROM jam_history WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
),
incidents AS (
    FROM incident_history WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
)
SELECT 'delays' AS panel, observed_at::DATE::VARCHAR AS group_1, leader AS group_2,
    leader IS NULL AS is_other, count(*) AS records, avg(delay_s) AS measure
FROM delayed LEFT JOIN leaders ON city = leader
GROUP BY ALL
UNION ALL
SELECT 'speeds', (speed_kmh::HUGEINT - (speed_kmh % 10 + 10) % 10)::VARCHAR, road_type, false,
    count(*), coalesce(sum(length_m), 0)::DOUBLE
FROM jams
GROUP BY ALL
UNION ALL
SELECT 'reporters', country, incident_type, false, count(*), count(DISTINCT report_by)::DOUBLE
FROM incidents
GROUP BY ALL
