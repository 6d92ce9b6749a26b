"""DuckDB reference queries for each streaming job's expected output after processing all input."""

from threadlens.plans.sql import prepend_dependencies

CLEANED_COMMENTS_SQL = prepend_dependencies("""
-- uses: text_labels
SELECT comment_id, retrieved_at, coalesce(cleaned, '') AS cleaned_comment,
    coalesce(sentiment, 'neutral') AS comment_sentiment
FROM post_comments LEFT JOIN text_labels ON text = body
""")

HOURLY_SENTIMENT_SQL = prepend_dependencies("""
-- uses: cleaned_threads
SELECT date_trunc('hour', comment_time) AS hour_start,
    count(*) FILTER (comment_sentiment = 'negative') AS negative,
    count(*) FILTER (comment_sentiment = 'neutral') AS neutral,
    count(*) FILTER (comment_sentiment = 'positive') AS positive,
    positive / count(*) AS pos_rate
FROM cleaned_threads WHERE comment_time IS NOT NULL GROUP BY hour_start
""")

DAILY_SENTIMENT_PRICES_SQL = prepend_dependencies("""
-- uses: daily_sentiment, load_daily_quotes
SELECT post_date, negative, neutral, positive, open_price, volume
FROM daily_sentiment LEFT JOIN load_daily_quotes ON post_date = trade_date
""")

COMMUNITY_COUNTS_SQL = """
SELECT subreddit, created_utc::DATE AS post_date, count(*) AS n_rows
FROM submissions WHERE created_utc IS NOT NULL GROUP BY ALL
"""

COMMENT_PAIRS_SQL = prepend_dependencies("""
-- uses: build_thread_extract
SELECT comment_id, submission_id, subreddit, score, timestamp_init, comment_score, timestamp_comment
FROM build_thread_extract
""")

LATEST_PRICES_SQL = prepend_dependencies("""
-- uses: usable_opens, price_trend_by_symbol, scale_prices
SELECT symbol, trade_date, o.open_price, stock_change, stock_trend, scaled
FROM usable_opens o JOIN scale_prices USING (symbol, trade_date)
LEFT JOIN price_trend_by_symbol USING (symbol, trade_date)
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
""")
