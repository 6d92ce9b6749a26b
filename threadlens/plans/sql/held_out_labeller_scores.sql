-- How positive the lexicon and the pretrained network find each held-out rated post.
-- uses: stratified_post_split, text_words, pretrained_probabilities
WITH texts AS (
    SELECT submission_id, content AS text FROM threads
    QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY comment_id) = 1
), tones AS (
    SELECT text, sum(weight) AS tone FROM text_words JOIN lexicon USING (word) GROUP BY text
)
SELECT submission_id, coalesce(tone, 0) AS lexicon, coalesce(probability, 0) AS pretrained
FROM stratified_post_split
JOIN texts USING (submission_id)
LEFT JOIN tones USING (text)
LEFT JOIN (FROM pretrained_probabilities WHERE class = 3) USING (text)
WHERE side = 'test'
