WITH RECURSIVE incidents AS (
    SELECT *, coords.longitude, coords.latitude FROM incident_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
),
jams AS (
    SELECT * FROM jam_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
),
homes AS (
    SELECT city, street, floor(32 * longitude) AS x, floor(32 * latitude) AS y
    FROM incidents
    WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
    GROUP BY city, street, x, y
    QUALIFY row_number() OVER (PARTITION BY city, street ORDER BY count(*) DESC, x, y) = 1
),
housed AS (FROM jams LEFT JOIN homes USING (city, street)),
links AS (
    SELECT child.id, first(parent.id ORDER BY parent.pub_millis DESC, parent.id) AS parent_id
    FROM housed AS child LEFT JOIN housed AS parent
        ON parent.city = child.city AND parent.street <> child.street
        AND abs(parent.x - child.x) <= 1 AND abs(parent.y - child.y) <= 1
        AND child.pub_millis::HUGEINT - parent.pub_millis BETWEEN 1 AND 600000
    GROUP BY child.id
),
chains AS (
    SELECT id, parent_id, id AS root_id, 0::BIGINT AS hops FROM links WHERE parent_id IS NULL
    UNION ALL
    SELECT links.id, links.parent_id, root_id, hops + 1
    FROM chains JOIN links ON links.parent_id = chains.id
)
FROM chains
