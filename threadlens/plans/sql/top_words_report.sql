-- uses: term_vocabulary
SELECT (row_number() OVER (ORDER BY n_occurrences DESC, term))::INT AS rank, term, n_occurrences
FROM term_vocabulary QUALIFY rank <= 10
