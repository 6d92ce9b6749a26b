-- Every export record but the headers, with its fields and the reason to reject it, if any.
WITH split AS (
    SELECT *, [
        nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(',' || csv_text, ',("(?:[^"]|"")*"|[^",]*)', 1)
    ] AS fields
    FROM thread_exports WHERE record_no <> 0
), typed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(f, '-?[0-9]+(\.0)?')
            THEN try_cast(split_part(f, '.', 1) AS BIGINT) END
        FOR f IN fields
    ] AS numbers
    FROM split
)
SELECT *, CASE
    WHEN coalesce(csv_text, '') = '' THEN 'empty'
    WHEN NOT regexp_full_match(',' || csv_text, '(,("([^"]|"")*"|[^",\r\n]*))+') THEN 'quoting'
    WHEN len(fields) <> 12 THEN 'field_count'
    WHEN list_bool_or([fields[n] IS NOT NULL AND numbers[n] IS NULL FOR n IN [2, 3, 5, 8, 10, 12]])
        OR list_bool_or([numbers[n] NOT BETWEEN -2147483648 AND 2147483647 FOR n IN [8, 12]])
        THEN 'integer'
    WHEN fields[2] IS NULL OR fields[3] IS NULL THEN 'missing_id'
    END AS reason
FROM typed
