WITH checked AS (
    SELECT DISTINCT example_id, model_name,
        CASE WHEN len(probs) = 3 AND len([p FOR p IN probs IF p BETWEEN 0 AND 1]) = 3
            THEN probs END AS usable
    FROM model_scores
)
SELECT example_id, model_name, list_position(usable, list_max(usable)) - 1 AS class_index,
    ['negative', 'neutral', 'positive'][class_index + 1] AS predicted,
    list_max(usable) AS confidence
FROM checked
