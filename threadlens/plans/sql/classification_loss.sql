-- uses: rated_scores, sentiment_classes
SELECT model_name, count(*) AS n_rows, avg(-ln(greatest(probs[place], 1e-7))) AS cross_entropy,
    avg(list_avg([(probs[n] - (n = place)::INT) ^ 2 FOR n IN [1, 2, 3]])) AS squared_error
FROM rated_scores JOIN sentiment_classes ON class = actual GROUP BY model_name
