-- uses: cleaned_threads, load_daily_quotes, discussed_price_trend
WITH complete AS (
    SELECT *,
        count(*) FILTER (submission_sentiment = 'negative') OVER same_day AS neg_sentiment_count,
        count(*) FILTER (submission_sentiment = 'neutral') OVER same_day AS neu_sentiment_count,
        count(*) FILTER (submission_sentiment = 'positive') OVER same_day AS pos_sentiment_count
    FROM load_daily_quotes JOIN discussed_price_trend USING (trade_date)
    JOIN cleaned_threads ON new_date = trade_date
    WHERE content IS NOT NULL AND score IS NOT NULL AND comment_score IS NOT NULL
        AND submission_weekday IS NOT NULL AND submission_length IS NOT NULL
        AND comment_length IS NOT NULL AND volume IS NOT NULL
    WINDOW same_day AS (PARTITION BY trade_date)
)
SELECT trade_date, comment_score, submission_weekday, comment_sentiment, volume, stock_trend,
    neg_sentiment_count, neu_sentiment_count, pos_sentiment_count,
    avg(submission_length) AS average_submission_length, avg(score) AS average_submission_score
FROM complete GROUP BY ALL
