-- uses: distinct_threads
SELECT kind, text_length, count(*) AS n_rows
FROM (
    SELECT 'submission' AS kind, submission_length AS text_length FROM distinct_threads
    UNION ALL SELECT 'comment', comment_length FROM distinct_threads
)
WHERE text_length IS NOT NULL GROUP BY ALL
