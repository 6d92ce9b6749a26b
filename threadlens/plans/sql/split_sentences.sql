-- uses: distinct_threads
WITH split AS (
    SELECT comment_id,
        regexp_extract_all(comment_body, '(?s).*?(?:[.!?][\t-\r\x{85}\pZ]|$)') AS pieces
    FROM distinct_threads
), trimmed AS (
    SELECT comment_id, generate_subscripts(pieces, 1) AS piece_no,
        regexp_replace(unnest(pieces), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS sentence
    FROM split
)
SELECT comment_id, (row_number() OVER (PARTITION BY comment_id ORDER BY piece_no))::INT
    AS sentence_no, sentence
FROM trimmed WHERE sentence <> ''
