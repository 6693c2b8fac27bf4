WITH incidents AS (
    SELECT *, coords.longitude, coords.latitude FROM incident_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
),
boxes AS (
    SELECT region_name, split_part(url, '#', 1) AS address,
        try_cast(regexp_extract(address, '[?&]top=([^&]*)', 1) AS DOUBLE) AS north,
        try_cast(regexp_extract(address, '[?&]bottom=([^&]*)', 1) AS DOUBLE) AS south,
        try_cast(regexp_extract(address, '[?&]left=([^&]*)', 1) AS DOUBLE) AS west,
        try_cast(regexp_extract(address, '[?&]right=([^&]*)', 1) AS DOUBLE) AS east
    FROM feed_regions
)
SELECT region_name,
    floor(longitude * 128)::BIGINT AS cell_x,
    floor(latitude * 128)::BIGINT AS cell_y,
    count(*) AS incidents,
    count(*) FILTER (incident_type = 'ACCIDENT') AS accidents
FROM incidents
JOIN boxes ON longitude BETWEEN west AND east AND latitude BETWEEN south AND north
WHERE isfinite(north + south + west + east)
GROUP BY ALL
