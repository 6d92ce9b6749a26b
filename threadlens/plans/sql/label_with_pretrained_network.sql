-- uses: distinct_threads, pretrained_probabilities
WITH verdicts AS (
    SELECT text, max(probability) AS confidence,
        ['negative', 'neutral', 'positive'][first(class ORDER BY probability DESC, class)] AS name
    FROM pretrained_probabilities GROUP BY text
)
SELECT comment_id, submission_id,
    coalesce(post.name, 'neutral') AS submission_sentiment,
    coalesce(post.confidence, 1) AS submission_confidence,
    coalesce(reply.name, 'neutral') AS comment_sentiment,
    coalesce(reply.confidence, 1) AS comment_confidence
FROM distinct_threads
LEFT JOIN verdicts post ON post.text = content
LEFT JOIN verdicts reply ON reply.text = comment_body
