-- uses: character_terms
WITH shares AS (
    SELECT topic, term, unnest([100, 60]) AS lambda_percent,
        n / sum(n) OVER (PARTITION BY topic) AS phi,
        sum(n) OVER (PARTITION BY term) / sum(n) OVER () AS p,
        sum(n) OVER (PARTITION BY topic) / sum(n) OVER () AS prevalence
    FROM character_terms
), scored AS (
    SELECT *, lambda_percent / 100 * ln(phi) + (1 - lambda_percent / 100) * ln(phi / p) AS relevance
    FROM shares
)
SELECT topic, lambda_percent,
    (row_number() OVER (
        PARTITION BY topic, lambda_percent ORDER BY round(relevance, 12) DESC, term
    ))::INT AS rank,
    term, phi, relevance, prevalence
FROM scored QUALIFY rank <= 30
