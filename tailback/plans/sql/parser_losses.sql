WITH messages AS (
    SELECT *, decode(msg_value, 'replace') AS decoded,
        if(encode(decoded) = msg_value AND try(json_type(decoded)) = 'OBJECT', decoded, NULL)
            AS record
    FROM topic_messages
),
fields (topic, field_name, member) AS (
    VALUES
        ('incidents', 'n_thumbs_up', 'nThumbsUp'),
        ('incidents', 'report_rating', 'reportRating'),
        ('incidents', 'reliability', 'reliability'),
        ('incidents', 'coords', 'location'),
        ('incidents', 'longitude', '$.location.longitude'),
        ('incidents', 'latitude', '$.location.latitude'),
        ('incidents', 'pub_millis', 'timestamp'),
        ('jams', 'severity', 'severity'),
        ('jams', 'speed_kmh', 'speedKMH'),
        ('jams', 'length_m', 'length'),
        ('jams', 'delay_s', 'delay'),
        ('jams', 'pub_millis', 'timestamp'),
        ('jams', 'update_millis', 'updateMillis')
),
sent AS (
    SELECT topic, field_name, record ->> member AS value,
        CASE
            WHEN field_name = 'coords' THEN json_type(record, member) = 'OBJECT'
            WHEN field_name IN ('longitude', 'latitude')
                THEN json_type(record, member) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            ELSE json_type(record, member) LIKE '%INT' AND try_cast(value AS BIGINT) IS NOT NULL
        END AS kept
    FROM messages JOIN fields USING (topic)
)
SELECT topic, field_name,
    count(value) AS sent_values,
    count(value) FILTER (NOT kept) AS lost_values,
    min(value) FILTER (NOT kept) AS example
FROM sent
GROUP BY topic, field_name
