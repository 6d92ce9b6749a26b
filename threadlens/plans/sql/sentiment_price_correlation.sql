-- uses: price_trend_by_symbol, daily_sentiment
SELECT symbol, count(*) AS n_days,
    CASE WHEN count(DISTINCT pos_rate) > 1 AND count(DISTINCT stock_change) > 1
        THEN corr(pos_rate, stock_change) END AS r
FROM price_trend_by_symbol JOIN daily_sentiment ON post_date = trade_date GROUP BY symbol
