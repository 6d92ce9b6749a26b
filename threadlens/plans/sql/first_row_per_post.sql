SELECT comment_id, submission_id, content, score, timestamp_init FROM threads
QUALIFY row_number() OVER (PARTITION BY content ORDER BY comment_id) = 1
