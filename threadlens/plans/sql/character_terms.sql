-- How often each term occurs in the documents of each character.
-- uses: document_terms, tag_character_topics
SELECT topic, term, count(*) AS n
FROM document_terms JOIN tag_character_topics USING (comment_id)
GROUP BY ALL
