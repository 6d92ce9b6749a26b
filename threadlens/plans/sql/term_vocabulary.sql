-- uses: distinct_threads, document_terms
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id, count(*) AS n_occurrences,
    count(DISTINCT comment_id) AS doc_freq,
    ln((SELECT 1 + count(*) FROM distinct_threads) / (1 + doc_freq)) + 1 AS idf
FROM document_terms GROUP BY term
