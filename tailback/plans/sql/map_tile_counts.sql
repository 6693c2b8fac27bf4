WITH incidents AS (
    SELECT * FROM incident_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
)
SELECT zoom::INT AS zoom,
    floor(pow(2, zoom) * (coords.longitude + 180) / 360)::BIGINT AS tile_x,
    floor(pow(2, zoom) * (1 - asinh(tan(radians(coords.latitude))) / pi()) / 2)::BIGINT AS tile_y,
    count(*) AS incidents,
    avg(coords.longitude) AS longitude,
    avg(coords.latitude) AS latitude
FROM incidents, range(15) AS zooms (zoom)
WHERE coords.longitude >= -180 AND coords.longitude < 180 AND coords.latitude BETWEEN -85 AND 85
GROUP BY ALL
