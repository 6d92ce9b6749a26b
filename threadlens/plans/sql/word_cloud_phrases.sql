-- uses: analysis_terms
WITH texts AS (
    SELECT string_split(terms, ' ') AS list, count(DISTINCT comment_id) AS copies
    FROM analysis_terms JOIN threads USING (comment_id)
    WHERE n_terms > 1 GROUP BY submission_id, content, terms
),
neighbours AS (SELECT unnest(list[:-2]) AS a, unnest(list[2:]) AS b, copies FROM texts),
pairs AS (
    SELECT a, b, sum(copies)::BIGINT AS n_occurrences, count(*) AS n, sum(n) OVER () AS n_all,
        sum(n) OVER (PARTITION BY a) AS n_a, sum(n) OVER (PARTITION BY b) AS n_b
    FROM neighbours GROUP BY a, b
)
SELECT a || ' ' || b AS phrase, n_occurrences,
    2 * list_sum([
        if(cell[1] = 0, 0, cell[1] * ln(cell[1] * n_all / (cell[2] * cell[3]))) FOR cell IN [
            [n, n_a, n_b], [n_a - n, n_a, n_all - n_b], [n_b - n, n_all - n_a, n_b],
            [n_all - n_a - n_b + n, n_all - n_a, n_all - n_b]
        ]
    ]) AS score
FROM pairs WHERE n * n_all > n_a * n_b AND score >= 30
