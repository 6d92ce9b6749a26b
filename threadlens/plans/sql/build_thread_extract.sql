-- uses: latest_submissions, latest_comments
SELECT comment_id, submission_id, p.subreddit,
    nullif(concat_ws(' ', nullif(title, ''), nullif(selftext, '')), '') AS content,
    p.score, p.created_utc AS timestamp_init, strftime(p.created_utc, '%a') AS submission_weekday,
    length(content)::INT AS submission_length,
    body AS comment_body, c.score AS comment_score, c.created_utc AS timestamp_comment,
    length(body)::INT AS comment_length
FROM latest_comments c JOIN latest_submissions p USING (submission_id)
