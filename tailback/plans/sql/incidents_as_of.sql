SELECT time_bucket(INTERVAL 1 HOUR, observed_at + INTERVAL 15 MINUTE) AS frame_at,
    id, observed_at, city, incident_type, reliability, coords.longitude, coords.latitude
FROM incident_history
WHERE id IS NOT NULL AND observed_at > frame_at - INTERVAL 15 MINUTE AND observed_at <= frame_at
QUALIFY row_number() OVER (PARTITION BY frame_at, id ORDER BY observed_at DESC, obs_no DESC) = 1
