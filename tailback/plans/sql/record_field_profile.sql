WITH incidents AS (
    SELECT obs_no, observed_at, COLUMNS(* EXCLUDE (obs_no, observed_at, coords))::VARCHAR,
        if(coords.longitude = 0, '0', replace(coords.longitude::VARCHAR, '-nan', 'nan')) longitude,
        if(coords.latitude = 0, '0', replace(coords.latitude::VARCHAR, '-nan', 'nan')) latitude
    FROM incident_history
),
jams AS (
    SELECT obs_no, observed_at, COLUMNS(* EXCLUDE (obs_no, observed_at))::VARCHAR FROM jam_history
),
cells AS (
    SELECT 'incident' AS kind, * FROM incidents
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (obs_no, observed_at))))
    UNION
    SELECT 'jam', * FROM jams
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (obs_no, observed_at))))
)
SELECT kind,
    (observed_at AT TIME ZONE 'UTC')::DATE AS obs_date,
    field_name,
    count(*) AS total_rows,
    count(*) - count(value) AS null_rows,
    count(*) FILTER (value = '') AS empty_rows,
    count(DISTINCT value) AS distinct_values
FROM cells
GROUP BY ALL
