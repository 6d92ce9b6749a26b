-- uses: latest_comments, text_labels
SELECT subreddit, date_trunc('month', created_utc)::DATE AS month_start,
    count(*) FILTER (sentiment = 'negative') AS negative,
    count(*) FILTER (coalesce(sentiment, 'neutral') = 'neutral') AS neutral,
    count(*) FILTER (sentiment = 'positive') AS positive,
    positive / count(*) AS pos_rate, avg(score) AS mean_score
FROM latest_comments LEFT JOIN text_labels ON text = body
WHERE created_utc IS NOT NULL
GROUP BY subreddit, month_start
