-- One row per occurrence of a word or word pair in a rated post.
-- uses: stratified_post_split, text_words
WITH texts AS (
    SELECT submission_id, content FROM threads
    QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY comment_id) = 1
), words AS (
    SELECT submission_id, side, word,
        lead(word) OVER (PARTITION BY submission_id ORDER BY word_no) AS next_word
    FROM stratified_post_split JOIN texts USING (submission_id) JOIN text_words ON text = content
)
SELECT submission_id, side, word AS gram FROM words
UNION ALL
SELECT submission_id, side, word || ' ' || next_word FROM words WHERE next_word IS NOT NULL
