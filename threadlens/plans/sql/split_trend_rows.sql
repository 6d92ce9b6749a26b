-- uses: trend_features
WITH draws AS (
    SELECT trade_date,
        concat_ws(':', 529, trade_date, comment_score, submission_weekday, comment_sentiment) AS key,
        ('0x' || md5(key)[:8])::BIGINT < 0.2 * 2 ** 32 AS held_out
    FROM trend_features
)
SELECT trade_date, count(*) FILTER (NOT held_out) AS n_train,
    count(*) FILTER (held_out) AS n_validation
FROM draws GROUP BY trade_date
