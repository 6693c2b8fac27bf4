WITH incident_fill AS (SELECT count(COLUMNS(*)) FROM stored_incidents),
jam_fill AS (SELECT count(COLUMNS(*)) FROM stored_jams),
described AS (
    SELECT 'incidents' AS table_name, *
    FROM (UNPIVOT incident_fill ON COLUMNS(*) INTO NAME column_name VALUE filled_rows)
    JOIN (DESCRIBE stored_incidents) USING (column_name)
    UNION ALL
    SELECT 'jams', *
    FROM (UNPIVOT jam_fill ON COLUMNS(*) INTO NAME column_name VALUE filled_rows)
    JOIN (DESCRIBE stored_jams) USING (column_name)
)
SELECT table_name, column_name,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'bigint'
        ELSE 'map<string,double>'
    END AS data_type,
    column_name = 'id' AS is_key,
    max(filled_rows) OVER (PARTITION BY table_name) AS table_rows,
    filled_rows
FROM described
