-- uses: distinct_threads, text_words
SELECT comment_id, token_no::INT AS token_no, token, word, coalesce(weight, 0) AS weight
FROM distinct_threads JOIN text_words ON text = comment_body LEFT JOIN lexicon USING (word)
