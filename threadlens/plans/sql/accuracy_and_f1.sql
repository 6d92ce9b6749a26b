-- uses: confusion_matrix
WITH diagonal AS (
    SELECT model_name, n_rows AS hits,
        sum(n_rows) OVER (PARTITION BY model_name, actual) AS n_actual,
        sum(n_rows) OVER (PARTITION BY model_name, predicted) AS n_predicted
    FROM confusion_matrix QUALIFY actual = predicted
)
SELECT model_name, sum(n_actual)::BIGINT AS n_rows, sum(hits) / n_rows AS accuracy,
    sum(CASE WHEN hits > 0 THEN n_actual * 2 * hits / (n_actual + n_predicted) ELSE 0 END) / n_rows
        AS weighted_f1
FROM diagonal GROUP BY model_name
