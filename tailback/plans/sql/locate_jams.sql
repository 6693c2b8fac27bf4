WITH incidents AS (
    SELECT *, coords.longitude, coords.latitude FROM incident_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
),
jams AS (
    SELECT * FROM jam_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
),
placed AS (
    FROM incidents
    WHERE abs(longitude) <= 180 AND abs(latitude) <= 90 AND (longitude <> 0 OR latitude <> 0)
),
streets AS (
    SELECT city, street, count(*) AS sources, median(longitude) AS x, median(latitude) AS y
    FROM placed GROUP BY ALL
),
cities AS (
    SELECT city, count(*) AS sources, median(longitude) AS x, median(latitude) AS y
    FROM placed GROUP BY ALL
)
SELECT id,
    CASE
        WHEN streets.sources > 0 THEN 'street'
        WHEN cities.sources > 0 THEN 'city'
        ELSE 'none'
    END AS located_by,
    coalesce(streets.sources, cities.sources, 0) AS sources,
    coalesce(streets.x, cities.x) AS longitude,
    coalesce(streets.y, cities.y) AS latitude
FROM jams LEFT JOIN streets USING (city, street) LEFT JOIN cities USING (city)
