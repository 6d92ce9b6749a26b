-- uses: encode_trend_features
WITH names AS (
    SELECT [
        'comment_score', 'volume', 'neg_sentiment_count', 'neu_sentiment_count',
        'pos_sentiment_count', 'average_submission_length', 'average_submission_score',
        'stock_trend_ix'
    ] AS variables
), cells AS (
    SELECT x, unnest(variables) AS y FROM (SELECT variables, unnest(variables) AS x FROM names)
), observed AS (
    SELECT (trade_date, comment_score, submission_weekday, comment_sentiment) AS grain,
        unnest([feature, CASE WHEN slot = 0 THEN 'stock_trend_ix' END]) AS name,
        unnest([feature_value, label_index]) AS value
    FROM encode_trend_features WHERE side = 'train' AND feature NOT LIKE 'weekday%'
), correlated AS (
    SELECT a.name AS x, b.name AS y, corr(a.value, b.value) AS r
    FROM observed a JOIN observed b USING (grain)
    WHERE a.name IS NOT NULL AND b.name IS NOT NULL
    GROUP BY x, y HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
)
SELECT x, y, r FROM cells LEFT JOIN correlated USING (x, y)
