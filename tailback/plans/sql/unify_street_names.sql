WITH spellings AS (
    SELECT city, street, count(*) AS observations,
        nfc_normalize(lower(regexp_replace(trim(street, ' '), ' +', ' ', 'g'))) AS match_key
    FROM (
        SELECT DISTINCT obs_no, city, street FROM incident_history
        UNION ALL
        SELECT DISTINCT obs_no, city, street FROM jam_history
    )
    WHERE city IS NOT NULL AND street IS NOT NULL
    GROUP BY city, street
)
SELECT *,
    first(street) OVER (PARTITION BY city, match_key ORDER BY observations DESC, street)
        AS usual_street
FROM spellings
