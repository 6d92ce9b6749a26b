-- uses: cleaned_threads, load_daily_quotes
SELECT new_date, count(*) AS n_rows, count(DISTINCT submission_id) AS n_posts,
    sum(is_movie)::BIGINT AS n_movie, sum(in_topic)::BIGINT AS n_in_topic,
    count(*) FILTER (comment_sentiment = 'positive') AS n_positive_comments, open_price
FROM cleaned_threads LEFT JOIN load_daily_quotes ON new_date = trade_date
GROUP BY new_date, open_price
