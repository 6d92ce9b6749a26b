-- uses: cleaned_threads
SELECT new_date AS post_date,
    count(*) FILTER (submission_sentiment = 'negative') AS negative,
    count(*) FILTER (submission_sentiment = 'neutral') AS neutral,
    count(*) FILTER (submission_sentiment = 'positive') AS positive,
    positive / count(*) AS pos_rate
FROM cleaned_threads WHERE new_date IS NOT NULL GROUP BY new_date
