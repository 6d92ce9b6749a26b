-- uses: cleaned_threads
SELECT kind, weekday,
    list_position(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'], weekday) AS weekday_no,
    count(*) FILTER (sentiment = 'negative') AS negative,
    count(*) FILTER (sentiment = 'neutral') AS neutral,
    count(*) FILTER (sentiment = 'positive') AS positive,
    count(*) AS total
FROM (
    SELECT 'submission' AS kind, submission_weekday AS weekday, submission_sentiment AS sentiment
    FROM cleaned_threads
    UNION ALL SELECT 'comment', strftime(comment_time, '%a'), comment_sentiment FROM cleaned_threads
)
GROUP BY kind, weekday HAVING weekday_no IS NOT NULL
