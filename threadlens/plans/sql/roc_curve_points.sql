-- uses: rated_scores
WITH scored AS (
    SELECT model_name, actual, unnest(['negative', 'neutral', 'positive']) AS target,
        unnest(probs) AS threshold
    FROM rated_scores
)
SELECT DISTINCT model_name, target, threshold,
    count(*) FILTER (actual <> target) OVER at_or_above
        / nullif(count(*) FILTER (actual <> target) OVER curve, 0) AS fpr,
    count(*) FILTER (actual = target) OVER at_or_above
        / nullif(count(*) FILTER (actual = target) OVER curve, 0) AS tpr
FROM scored
WINDOW curve AS (PARTITION BY model_name, target),
    at_or_above AS (PARTITION BY model_name, target ORDER BY threshold DESC)
