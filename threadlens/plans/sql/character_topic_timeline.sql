-- uses: cleaned_threads, tag_character_topics, load_daily_quotes
SELECT topic, new_date, count(DISTINCT submission_id) AS n_posts, count(*) AS n_comments,
    avg((comment_sentiment = 'positive')::INT) AS pos_rate, avg(in_topic) AS in_topic_rate,
    open_price
FROM cleaned_threads JOIN tag_character_topics USING (comment_id, submission_id)
LEFT JOIN load_daily_quotes ON new_date = trade_date
WHERE new_date IS NOT NULL GROUP BY topic, new_date, open_price
