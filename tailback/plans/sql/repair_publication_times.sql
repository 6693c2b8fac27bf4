WITH records AS (
    SELECT kind, id,
        arg_max_null(pub_millis, obs_no) AS pub_millis,
        floor(epoch_us(min(observed_at)) / 1000)::BIGINT AS sighted
    FROM (
        SELECT 'incident' AS kind, id, obs_no, observed_at, pub_millis FROM incident_history
        UNION ALL
        SELECT 'jam', id, obs_no, observed_at, pub_millis FROM jam_history
    )
    WHERE id IS NOT NULL
    GROUP BY kind, id
)
SELECT kind, id,
    CASE
        WHEN coalesce(pub_millis, 0) = 0 THEN 'missing'
        WHEN sighted - pub_millis::HUGEINT BETWEEN -300000 AND 31536000000 THEN NULL
        WHEN sighted - pub_millis::HUGEINT * 1000 BETWEEN -300000 AND 31536000000 THEN 'in_seconds'
        WHEN pub_millis > sighted THEN 'in_future'
        ELSE 'too_old'
    END AS fault,
    pub_millis,
    if(fault = 'in_seconds', pub_millis * 1000, sighted) AS repaired_millis
FROM records
WHERE fault IS NOT NULL
