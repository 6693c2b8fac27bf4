WITH RECURSIVE incidents AS (
    SELECT *, coords.longitude, coords.latitude FROM incident_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
),
dense AS (
    SELECT [floor(longitude * 128)::BIGINT, floor(latitude * 128)::BIGINT] AS cell,
        count(*) AS accidents
    FROM incidents
    WHERE incident_type = 'ACCIDENT'
        AND abs(longitude) <= 180 AND abs(latitude) <= 90 AND (longitude <> 0 OR latitude <> 0)
    GROUP BY cell
    QUALIFY count(*) > avg(count(*)) OVER ()
),
reachable AS (
    SELECT cell AS origin, cell, accidents FROM dense
    UNION
    SELECT origin, dense.cell, dense.accidents
    FROM reachable JOIN dense
        ON abs(dense.cell[1] - reachable.cell[1]) <= 1
        AND abs(dense.cell[2] - reachable.cell[2]) <= 1
)
SELECT origin[1] AS cell_x, origin[2] AS cell_y,
    max(accidents) FILTER (cell = origin) AS accidents,
    min(cell)[1] AS zone_x, min(cell)[2] AS zone_y,
    count(*) AS zone_cells,
    sum(accidents)::BIGINT AS zone_accidents
FROM reachable
GROUP BY origin
