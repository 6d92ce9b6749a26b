-- uses: cleaned_threads, sentiment_classes
WITH posts AS (
    SELECT submission_id, sentiment AS actual, arg_min(submission_sentiment, comment_id) AS predicted
    FROM cleaned_threads JOIN post_labels USING (submission_id) GROUP BY submission_id, sentiment
), cells AS (
    SELECT class AS actual, unnest(['negative', 'neutral', 'positive']) AS predicted
    FROM sentiment_classes
)
SELECT actual, predicted, count(submission_id) AS n_posts,
    n_posts / nullif(sum(n_posts) OVER (PARTITION BY actual), 0) AS share
FROM cells LEFT JOIN posts USING (actual, predicted) GROUP BY actual, predicted
