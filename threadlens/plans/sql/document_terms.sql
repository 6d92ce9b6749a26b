-- One row per occurrence of a term in a document.
-- uses: distinct_threads, text_words, chosen_lemmas
WITH text_terms AS (
    SELECT text, word_no, coalesce(lemma, word) AS term
    FROM text_words LEFT JOIN chosen_lemmas ON form = word
    WHERE length(word) >= 3 AND word <> 'the'
)
SELECT comment_id, word_no, term
FROM distinct_threads JOIN text_terms ON text = content
WHERE term NOT IN (SELECT word FROM stop_words)
