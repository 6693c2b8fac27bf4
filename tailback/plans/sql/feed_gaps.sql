WITH documents AS (
    SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS document
    FROM feed_snapshots
),
owners AS (
    SELECT url, arg_min(region_name, entry_no) AS region_name FROM feed_regions GROUP BY url
),
polls AS (
    SELECT region_name, fetched_at, document IS NOT NULL AS usable
    FROM documents JOIN owners USING (url)
),
gaps AS (
    SELECT region_name,
        lag(fetched_at) OVER (PARTITION BY region_name ORDER BY fetched_at) AS gap_start,
        fetched_at AS gap_end,
        (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
    FROM (SELECT DISTINCT region_name, fetched_at FROM polls WHERE usable)
)
SELECT *, (
    SELECT count(*) FROM polls
    WHERE polls.region_name = gaps.region_name AND fetched_at > gap_start AND fetched_at < gap_end
) AS failed_polls
FROM gaps
WHERE gap_seconds > 30
