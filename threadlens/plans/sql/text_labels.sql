-- The cleaned form and the sentiment of every distinct text that has words.
-- uses: text_words
SELECT text, string_agg(word, ' ' ORDER BY word_no) AS cleaned,
    CASE sign(sum(weight)) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END
        AS sentiment
FROM text_words LEFT JOIN lexicon USING (word)
GROUP BY text
