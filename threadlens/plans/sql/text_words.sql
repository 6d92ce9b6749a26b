-- The cleaned words of every distinct text in the tables, with the token each came from.
-- uses: chosen_lemmas
WITH texts AS (
    SELECT content AS text FROM threads
    UNION SELECT comment_body FROM threads
    UNION SELECT body FROM post_comments
    UNION SELECT title FROM submissions
    UNION SELECT selftext FROM submissions
), split AS (
    SELECT text, regexp_split_to_array(text, '[\t-\r\x{85}\pZ]+') AS pieces FROM texts
), trimmed AS (
    SELECT text, generate_subscripts(pieces, 1) AS piece_no,
        regexp_replace(unnest(pieces), '^[^\pL\p{Nd}]+|[^\pL\p{Nd}]+$', '', 'g') AS token
    FROM split
), numbered AS (
    SELECT text, token, row_number() OVER (PARTITION BY text ORDER BY piece_no) AS token_no
    FROM trimmed WHERE token <> ''
), lemmatized AS (
    SELECT text, token_no, token, coalesce(lemma, lower(token)) AS base
    FROM numbered LEFT JOIN chosen_lemmas ON form = lower(token)
    WHERE length(token) BETWEEN 2 AND 12 AND lower(token) NOT IN (SELECT word FROM stop_words)
)
SELECT text, token_no, token, regexp_replace(base, '\PL', '', 'g') AS word,
    row_number() OVER (PARTITION BY text ORDER BY token_no) AS word_no
FROM lemmatized
WHERE base NOT IN (SELECT word FROM stop_words) AND regexp_matches(base, '\pL')
