-- The thread rows without repeats, with the times that are spelled exactly and really exist.
SELECT DISTINCT *,
    CASE WHEN regexp_full_match(timestamp_init, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND timestamp_init >= '0001'
        THEN try_strptime(timestamp_init, '%Y-%m-%d %H:%M:%S')::DATE END AS new_date,
    CASE WHEN regexp_full_match(timestamp_comment, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND timestamp_comment >= '0001'
        THEN try_strptime(timestamp_comment, '%Y-%m-%d %H:%M:%S') END AS comment_time
FROM threads
