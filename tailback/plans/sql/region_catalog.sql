WITH addresses AS (
    SELECT *, string_split(regexp_extract(split_part(url, '#', 1), '\?(.*)', 1), '&') AS parts
    FROM feed_regions
),
parameters AS (
    SELECT entry_no, split_part(part, '=', 1) AS name,
        arg_min(part[instr(part, '=') + 1:], place) AS value,
        CASE WHEN regexp_full_match(value, '[-+0-9.eE]+') AND isfinite(try_cast(value AS DOUBLE))
            THEN try_cast(value AS DOUBLE) END AS number
    FROM addresses, unnest(parts) WITH ORDINALITY AS listed (part, place)
    WHERE contains(part, '=')
    GROUP BY entry_no, name
),
boxes AS (
    SELECT entry_no, region_name, url,
        max(number) FILTER (name = 'top') AS box_top,
        max(number) FILTER (name = 'bottom') AS box_bottom,
        max(number) FILTER (name = 'left') AS box_left,
        max(number) FILTER (name = 'right') AS box_right,
        max(value) FILTER (name = 'env') AS env,
        max(value) FILTER (name = 'types') AS feed_types
    FROM feed_regions LEFT JOIN parameters USING (entry_no)
    GROUP BY ALL
)
SELECT * EXCLUDE (url),
    (box_bottom BETWEEN -90 AND box_top AND box_top <= 90
        AND box_left BETWEEN -180 AND box_right AND box_right <= 180) IS TRUE AS box_valid,
    entry_no > min(entry_no) OVER (PARTITION BY url) AS shadowed
FROM boxes
