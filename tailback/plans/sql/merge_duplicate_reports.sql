WITH RECURSIVE incidents AS (
    SELECT *, coords.longitude, coords.latitude FROM incident_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
),
reports AS (
    SELECT id, incident_type, longitude, latitude, pub_millis::HUGEINT AS millis FROM incidents
    WHERE abs(longitude) <= 180 AND abs(latitude) <= 90 AND (longitude <> 0 OR latitude <> 0)
),
links AS (
    SELECT a.id AS member, b.id AS neighbour
    FROM reports AS a JOIN reports AS b USING (incident_type)
    WHERE b.millis BETWEEN a.millis - 1200000 AND a.millis + 1200000
        AND 2 * 6371000 * asin(sqrt(least(1,
            pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
        ))) <= 150
),
reachable AS (
    SELECT id, id AS member FROM incidents
    UNION
    SELECT id, neighbour FROM reachable JOIN links USING (member)
)
SELECT id, min(member) AS event_id, count(*) AS event_reports FROM reachable GROUP BY id
