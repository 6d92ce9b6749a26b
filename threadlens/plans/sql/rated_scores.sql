-- The distinct logged rows with a rated class and usable probabilities.
-- uses: predicted_classes
SELECT DISTINCT example_id, model_name, actual, probs, predicted
FROM model_scores JOIN predicted_classes USING (example_id, model_name)
WHERE predicted IS NOT NULL AND actual IN ('negative', 'neutral', 'positive')
