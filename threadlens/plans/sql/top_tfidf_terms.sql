-- uses: tfidf_weights
SELECT comment_id,
    (row_number() OVER (PARTITION BY comment_id ORDER BY round(score, 12) DESC, term))::INT AS rank,
    term, score
FROM tfidf_weights QUALIFY rank <= 10
