-- uses: distinct_threads, document_terms, character_terms, tag_character_topics
WITH top_terms AS (
    SELECT topic, term, row_number() OVER (PARTITION BY topic ORDER BY n DESC, term) AS rank
    FROM character_terms QUALIFY rank <= 20
), holders AS (
    SELECT topic, rank, list(DISTINCT comment_id) AS documents
    FROM top_terms JOIN document_terms USING (term) GROUP BY topic, rank
), scores AS (
    SELECT a.topic, avg(ln(
        (len(list_intersect(a.documents, b.documents)) / n + 1e-12) / (len(b.documents) / n)
    )) AS coherence
    FROM (SELECT *, (SELECT count(*) FROM distinct_threads) AS n FROM holders) a
    JOIN holders b ON a.topic = b.topic AND b.rank < a.rank
    GROUP BY a.topic
)
SELECT topic, count(*) AS n_documents,
    (SELECT count(*)::INT FROM top_terms WHERE top_terms.topic = tagged.topic) AS n_top_terms,
    coherence
FROM tag_character_topics tagged LEFT JOIN scores USING (topic)
GROUP BY tagged.topic, coherence
