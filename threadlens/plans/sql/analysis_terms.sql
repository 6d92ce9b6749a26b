-- uses: distinct_threads, document_terms
SELECT comment_id, coalesce(string_agg(term, ' ' ORDER BY word_no), '') AS terms,
    count(term)::INT AS n_terms
FROM distinct_threads LEFT JOIN document_terms USING (comment_id) GROUP BY comment_id
