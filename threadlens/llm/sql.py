"""Brute-force DuckDB reference queries for the deduplication jobs, comparing all overlapping pairs.

The queries share no code with the Spark jobs, and the tests check those jobs against them.
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(list(word) OVER five_words, ' ') AS shingle
    FROM placed
    WINDOW five_words AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    )
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

TEXTS_WITHOUT_SIMILAR_LINES = r"""
WITH lines AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
        list_distinct(regexp_extract_all(line, '[^ \t\r]+')) AS words
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    )
), postings AS (
    SELECT place, len(words) AS size, unnest(words) AS word FROM lines
), repeats AS (
    SELECT DISTINCT a.place, true AS is_repeat
    FROM postings a JOIN postings b ON a.word = b.word AND b.place < a.place
    WHERE 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
    GROUP BY a.place, b.place, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), rewritten AS (
    SELECT doc_id, count(is_repeat) AS removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_repeat IS NULL), '') AS text
    FROM lines LEFT JOIN repeats USING (place) GROUP BY doc_id
)
SELECT doc_id, rewritten.text, coalesce(removed_lines, 0) AS removed_lines
FROM documents LEFT JOIN rewritten USING (doc_id)
"""
