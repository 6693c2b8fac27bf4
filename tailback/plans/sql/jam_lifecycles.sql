WITH sightings AS (
    SELECT id, observed_at,
        if(delay_s >= 0, delay_s, NULL) AS delay,
        epoch_us(lead(observed_at) OVER in_time) - epoch_us(observed_at) AS held,
        update_millis < max(update_millis) OVER in_time AS stale
    FROM (SELECT DISTINCT * FROM jam_history WHERE id IS NOT NULL)
    WINDOW in_time AS (PARTITION BY id ORDER BY observed_at, obs_no)
)
SELECT id,
    min(observed_at) AS first_seen,
    max(observed_at) AS last_seen,
    count(*) AS observations,
    max(delay) AS peak_delay_s,
    first(observed_at ORDER BY delay DESC, observed_at) FILTER (delay IS NOT NULL) AS peak_at,
    sum(delay::DOUBLE * held) / nullif(sum(held) FILTER (delay IS NOT NULL), 0) AS mean_delay_s,
    count(*) FILTER (stale) AS stale_rows
FROM sightings
GROUP BY id
