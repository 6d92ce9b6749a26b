-- uses: document_terms, term_vocabulary
WITH counts AS (SELECT comment_id, term, count(*)::INT AS tf FROM document_terms GROUP BY ALL)
SELECT comment_id, term, tf,
    tf * idf / sqrt(sum((tf * idf) ^ 2) OVER (PARTITION BY comment_id)) AS score
FROM counts JOIN term_vocabulary USING (term)
