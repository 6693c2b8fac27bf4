WITH incidents AS (
    SELECT id, coords.longitude, coords.latitude FROM incident_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
),
boxes AS (
    SELECT split_part(url, '#', 1) AS address,
        try_cast(regexp_extract(address, '[?&]top=([^&]*)', 1) AS DOUBLE) AS north,
        try_cast(regexp_extract(address, '[?&]bottom=([^&]*)', 1) AS DOUBLE) AS south,
        try_cast(regexp_extract(address, '[?&]left=([^&]*)', 1) AS DOUBLE) AS west,
        try_cast(regexp_extract(address, '[?&]right=([^&]*)', 1) AS DOUBLE) AS east
    FROM feed_regions
),
boxed AS (
    SELECT id, bool_and(swapped) AS only_if_swapped
    FROM (
        SELECT id, false AS swapped, longitude AS x, latitude AS y FROM incidents
        UNION ALL
        SELECT id, true, latitude, longitude FROM incidents
    )
    JOIN boxes ON x BETWEEN west AND east AND y BETWEEN south AND north
    WHERE isfinite(north + south + west + east)
        AND abs(x) <= 180 AND abs(y) <= 90 AND (x <> 0 OR y <> 0)
    GROUP BY id
)
SELECT id,
    CASE
        WHEN longitude IS NULL OR latitude IS NULL THEN 'missing'
        WHEN only_if_swapped THEN 'swapped'
        WHEN NOT (abs(longitude) <= 180 AND abs(latitude) <= 90) THEN 'out_of_range'
        WHEN longitude = 0 AND latitude = 0 THEN 'zero'
        ELSE 'outside_regions'
    END AS fault,
    longitude, latitude,
    if(fault = 'swapped', latitude, NULL) AS repaired_longitude,
    if(fault = 'swapped', longitude, NULL) AS repaired_latitude
FROM incidents LEFT JOIN boxed USING (id)
WHERE only_if_swapped IS NOT FALSE
