WITH incidents AS (
    SELECT * FROM incident_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
),
jams AS (
    SELECT * FROM jam_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
)
SELECT kind, country,
    make_timestamptz(pub_millis // 3600000 * 3600000000) AS hour_start,
    count(*) AS records
FROM (
    SELECT 'incident' AS kind, country, pub_millis FROM incidents
    UNION ALL
    SELECT 'jam', country, pub_millis FROM jams
)
WHERE pub_millis BETWEEN 0 AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')
GROUP BY ALL
