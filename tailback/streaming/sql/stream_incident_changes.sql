WITH arrivals AS (
    SELECT DISTINCT ON (obs_no) * EXCLUDE (coords), coords.longitude, coords.latitude
    FROM incident_history
    WHERE id IS NOT NULL
),
steps AS (
    SELECT arrivals AS now, lag(arrivals) OVER (PARTITION BY id ORDER BY obs_no) AS was
    FROM arrivals
)
SELECT now.obs_no, now.id, now.observed_at,
    if(was.id IS NULL, 'new', 'changed') AS change_type,
    if(was.id IS NULL, NULL, concat_ws(',',
        if(now.additional_info IS DISTINCT FROM was.additional_info, 'additional_info', NULL),
        if(now.city IS DISTINCT FROM was.city, 'city', NULL),
        if(now.country IS DISTINCT FROM was.country, 'country', NULL),
        if(now.incident_type IS DISTINCT FROM was.incident_type, 'incident_type', NULL),
        if(now.latitude IS DISTINCT FROM was.latitude, 'latitude', NULL),
        if(now.longitude IS DISTINCT FROM was.longitude, 'longitude', NULL),
        if(now.n_thumbs_up IS DISTINCT FROM was.n_thumbs_up, 'n_thumbs_up', NULL),
        if(now.pub_millis IS DISTINCT FROM was.pub_millis, 'pub_millis', NULL),
        if(now.reliability IS DISTINCT FROM was.reliability, 'reliability', NULL),
        if(now.report_by IS DISTINCT FROM was.report_by, 'report_by', NULL),
        if(now.report_rating IS DISTINCT FROM was.report_rating, 'report_rating', NULL),
        if(now.street IS DISTINCT FROM was.street, 'street', NULL),
        if(now.subtype IS DISTINCT FROM was.subtype, 'subtype', NULL)
    )) AS changed_fields
FROM steps
WHERE changed_fields IS DISTINCT FROM ''
