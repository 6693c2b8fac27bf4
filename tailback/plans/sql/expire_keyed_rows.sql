WITH signs AS (
    SELECT 'incident' AS kind, id,
        greatest(kept.pub_millis, floor(epoch_us(observed_at) / 1000)::BIGINT) AS millis
    FROM stored_incidents AS kept LEFT JOIN incident_history USING (id)
    UNION ALL
    SELECT 'jam', id,
        greatest(kept.pub_millis, kept.update_millis, floor(epoch_us(observed_at) / 1000)::BIGINT)
    FROM stored_jams AS kept LEFT JOIN jam_history USING (id)
)
SELECT kind, id,
    max(millis) AS last_active_millis,
    if(max(millis) < epoch_ms(TIMESTAMP '2024-03-18'), 'archive', 'live') AS held_in
FROM signs
GROUP BY kind, id
