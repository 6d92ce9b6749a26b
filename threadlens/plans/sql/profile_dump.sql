WITH filled AS (
    SELECT 'submissions' AS table_name, *
    FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM submissions)
    UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
    UNION ALL
    SELECT 'post_comments', *
    FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM post_comments)
    UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
)
SELECT table_name, column_name, ordinal_position::INT AS position,
    CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' END AS data_type,
    n_rows, (count(*) OVER (PARTITION BY table_name))::INT AS n_columns,
    n_rows - n_filled AS n_null
FROM filled JOIN information_schema.columns c USING (table_name, column_name)
