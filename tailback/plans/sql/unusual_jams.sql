WITH peaks AS (
    SELECT id,
        arg_max_null(city, obs_no) AS city,
        arg_max_null(street, obs_no) AS street,
        max(delay_s) AS peak_delay_s
    FROM jam_history
    WHERE id IS NOT NULL
    GROUP BY id
),
centred AS (
    SELECT *, median(peak_delay_s::DOUBLE) OVER (PARTITION BY city, street) AS median_s
    FROM peaks
    WHERE city IS NOT NULL AND street IS NOT NULL AND peak_delay_s >= 0
    QUALIFY count(*) OVER (PARTITION BY city, street) >= 5
)
SELECT *,
    median(abs(peak_delay_s - median_s)) OVER (PARTITION BY city, street) AS mad_s,
    (peak_delay_s - median_s) / nullif(mad_s, 0) AS score
FROM centred
QUALIFY mad_s > 0 AND peak_delay_s > median_s + 5 * mad_s
