-- uses: rated_scores, accuracy_and_f1
WITH scored AS (
    SELECT model_name, actual = 'positive' AS is_target, unnest(['soft', 'hard']) AS kind,
        unnest([probs[3], (predicted = 'positive')::DOUBLE]) AS score
    FROM rated_scores
    QUALIFY count(DISTINCT actual = 'positive') OVER (PARTITION BY model_name) = 2
), points AS (
    SELECT DISTINCT model_name, kind, score,
        count(*) FILTER (is_target) OVER at_or_above / count(*) FILTER (is_target) OVER curve
            AS recall,
        count(*) FILTER (NOT is_target) OVER at_or_above
            / count(*) FILTER (NOT is_target) OVER curve AS fpr,
        avg(is_target::INT) OVER at_or_above AS precise
    FROM scored
    WINDOW curve AS (PARTITION BY model_name, kind),
        at_or_above AS (PARTITION BY model_name, kind ORDER BY score DESC)
), trapezoids AS (
    SELECT model_name, kind,
        (fpr - lag(fpr, 1, 0) OVER falling) * (recall + lag(recall, 1, 0) OVER falling) / 2 AS roc,
        (recall - lag(recall, 1, 0) OVER falling)
            * (precise + lag(precise, 1, precise) OVER falling) / 2 AS pr
    FROM points WINDOW falling AS (PARTITION BY model_name, kind ORDER BY score DESC)
)
SELECT model_name, accuracy,
    sum(roc) FILTER (kind = 'soft') AS roc_area, sum(pr) FILTER (kind = 'soft') AS pr_area,
    sum(roc) FILTER (kind = 'hard') AS hard_roc_area, sum(pr) FILTER (kind = 'hard') AS hard_pr_area
FROM accuracy_and_f1 LEFT JOIN trapezoids USING (model_name) GROUP BY model_name, accuracy
