WITH jammed AS (
    SELECT *,
        count(*) OVER (PARTITION BY city, street) AS slots,
        count(DISTINCT slot) OVER (PARTITION BY city) AS city_slots
    FROM (
        SELECT DISTINCT city, street, time_bucket(INTERVAL 15 MINUTE, observed_at) AS slot
        FROM jam_history
        WHERE id IS NOT NULL AND city IS NOT NULL AND street IS NOT NULL
    )
)
SELECT city, a.street AS street_a, b.street AS street_b, a.slots AS slots_a, b.slots AS slots_b,
    count(*) AS slots_both,
    count(*) * city_slots / (a.slots * b.slots) AS lift
FROM jammed AS a JOIN jammed AS b USING (city, city_slots, slot)
WHERE a.street < b.street
GROUP BY city, city_slots, street_a, street_b, slots_a, slots_b
HAVING slots_both >= 2 AND 100 * slots_both >= city_slots
