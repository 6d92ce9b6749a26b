-- uses: trend_features, split_trend_dates
WITH sided AS (
    SELECT * FROM trend_features JOIN split_trend_dates USING (trade_date)
), seen AS (
    SELECT name, list(value ORDER BY n DESC, value) AS by_frequency
    FROM (
        SELECT name, value, count(*) AS n
        FROM sided UNPIVOT (value FOR name IN (stock_trend, submission_weekday, comment_sentiment))
        WHERE side = 'train' GROUP BY name, value
    )
    GROUP BY name
), listed AS (
    SELECT *,
        coalesce((SELECT by_frequency FROM seen WHERE name = 'stock_trend'), []) AS trends,
        coalesce((SELECT by_frequency FROM seen WHERE name = 'comment_sentiment'), []) AS moods,
        coalesce((SELECT by_frequency[:-2] FROM seen WHERE name = 'submission_weekday'), [])
            AS weekdays
    FROM sided
), vectors AS (
    SELECT *,
        ['comment_score'] || ['weekday_' || d FOR d IN weekdays] || [
            'volume', 'neg_sentiment_count', 'neu_sentiment_count', 'pos_sentiment_count',
            'comment_sentiment', 'average_submission_length', 'average_submission_score'
        ] AS names,
        [comment_score::DOUBLE] || [(d = submission_weekday)::DOUBLE FOR d IN weekdays] || [
            volume, neg_sentiment_count, neu_sentiment_count, pos_sentiment_count,
            coalesce(list_position(moods, comment_sentiment) - 1, len(moods)),
            average_submission_length, average_submission_score
        ] AS numbers
    FROM listed
)
SELECT trade_date, comment_score, submission_weekday, comment_sentiment,
    (generate_subscripts(names, 1) - 1)::INT AS slot, side,
    coalesce(list_position(trends, stock_trend) - 1, len(trends))::INT AS label_index,
    unnest(names) AS feature, unnest(numbers) AS feature_value
FROM vectors
