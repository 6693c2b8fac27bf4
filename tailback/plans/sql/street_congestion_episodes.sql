WITH spans AS (
    SELECT arg_max_null(city, obs_no) AS city,
        arg_max_null(street, obs_no) AS street,
        min(observed_at) AS first_seen,
        max(observed_at) AS last_seen,
        max(severity) AS severity
    FROM jam_history
    WHERE id IS NOT NULL
    GROUP BY id
),
starts AS (
    SELECT DISTINCT city, street, first_seen AS started_at
    FROM spans AS own
    WHERE NOT EXISTS (
        FROM spans
        WHERE city = own.city AND street = own.street
            AND first_seen < own.first_seen AND last_seen + INTERVAL 10 MINUTE >= own.first_seen
    )
)
SELECT spans.city, spans.street, started_at,
    max(last_seen) AS ended_at,
    count(*) AS jams,
    max(severity) AS max_severity
FROM spans ASOF JOIN starts
    ON spans.city = starts.city AND spans.street = starts.street AND first_seen >= started_at
GROUP BY ALL
