WITH incidents AS (
    SELECT *, coords.longitude, coords.latitude FROM incident_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
),
accidents AS (
    SELECT id, longitude, latitude, pub_millis::HUGEINT AS millis FROM incidents
    WHERE incident_type = 'ACCIDENT'
        AND abs(longitude) <= 180 AND abs(latitude) <= 90 AND (longitude <> 0 OR latitude <> 0)
),
pairs AS (
    SELECT later.id, earlier.id AS primary_id,
        (later.millis - earlier.millis)::BIGINT AS lag_millis,
        2 * 6371000 * asin(sqrt(least(1,
            pow(sin(radians(earlier.latitude - later.latitude) / 2), 2)
            + cos(radians(later.latitude)) * cos(radians(earlier.latitude))
            * pow(sin(radians(earlier.longitude - later.longitude) / 2), 2)
        ))) AS metres
    FROM accidents AS later JOIN accidents AS earlier
        ON earlier.millis < later.millis AND earlier.millis >= later.millis - 3600000
)
SELECT id, primary_id, metres AS distance_m, lag_millis,
    count(*) OVER (PARTITION BY id) AS candidates
FROM pairs
WHERE metres > 150 AND metres <= 1000
QUALIFY row_number() OVER (PARTITION BY id ORDER BY metres, primary_id) = 1
