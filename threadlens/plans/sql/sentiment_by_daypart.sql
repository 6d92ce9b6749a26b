-- uses: sentiment_by_hour
SELECT
    CASE WHEN comment_hour <= 6 THEN 'night' WHEN comment_hour <= 12 THEN 'morning'
        WHEN comment_hour <= 18 THEN 'afternoon' ELSE 'evening' END AS time_interval,
    sum(negative)::BIGINT AS negative, sum(neutral)::BIGINT AS neutral,
    sum(positive)::BIGINT AS positive, sum(negative + neutral + positive)::BIGINT AS total,
    avg(pos_rate) AS pos_rate
FROM sentiment_by_hour GROUP BY time_interval
