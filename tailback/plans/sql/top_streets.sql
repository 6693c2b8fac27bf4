WITH incidents AS (
    SELECT * FROM incident_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
),
jams AS (
    SELECT * FROM jam_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
),
scores AS (
    SELECT 'incidents' AS metric, city, street, count(*) AS score FROM incidents GROUP BY ALL
    UNION ALL
    SELECT 'jams', city, street, count(*) FROM jams GROUP BY ALL
    UNION ALL
    SELECT 'delay', city, street, sum(greatest(delay_s, 0))::BIGINT FROM jams GROUP BY ALL
)
SELECT metric, city,
    row_number() OVER (PARTITION BY metric, city ORDER BY score DESC, street)::INT AS street_rank,
    street, score
FROM scores
WHERE city IS NOT NULL AND street IS NOT NULL AND score > 0
QUALIFY street_rank <= 10
