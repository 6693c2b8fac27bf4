WITH sightings AS (
    SELECT DISTINCT obs_no, id, city, speed_kmh, length_m,
        isodow(observed_at AT TIME ZONE 'UTC') AS week_day,
        hour(observed_at AT TIME ZONE 'UTC') AS day_hour
    FROM jam_history
    WHERE id IS NOT NULL AND city IS NOT NULL
),
cells AS (
    FROM (SELECT DISTINCT city FROM sightings),
        range(1, 8) AS days (week_day),
        range(24) AS hours (day_hour)
)
SELECT city, week_day::INT AS week_day, day_hour::INT AS day_hour,
    count(id) AS observations,
    count(DISTINCT id) AS jams,
    sum(speed_kmh::DOUBLE * length_m) FILTER (length_m > 0)
        / sum(length_m) FILTER (length_m > 0 AND speed_kmh IS NOT NULL) AS mean_speed_kmh
FROM cells LEFT JOIN sightings USING (city, week_day, day_hour)
GROUP BY ALL
