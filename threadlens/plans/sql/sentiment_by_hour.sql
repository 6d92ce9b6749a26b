-- uses: cleaned_threads
SELECT hour(comment_time)::INT AS comment_hour,
    count(*) FILTER (comment_sentiment = 'negative') AS negative,
    count(*) FILTER (comment_sentiment = 'neutral') AS neutral,
    count(*) FILTER (comment_sentiment = 'positive') AS positive,
    positive / count(*) AS pos_rate
FROM cleaned_threads WHERE comment_time IS NOT NULL GROUP BY comment_hour
