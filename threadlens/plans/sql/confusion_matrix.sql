-- uses: rated_scores
WITH cells AS (
    SELECT *, unnest(['negative', 'neutral', 'positive']) AS predicted
    FROM (
        SELECT DISTINCT model_name, unnest(['negative', 'neutral', 'positive']) AS actual
        FROM rated_scores
    )
)
SELECT model_name, actual, predicted, count(example_id) AS n_rows
FROM cells LEFT JOIN rated_scores USING (model_name, actual, predicted) GROUP BY ALL
