-- A term that only one topic has adds its share times ln 2.
-- uses: character_terms
WITH shares AS (
    SELECT topic, term, n / sum(n) OVER (PARTITION BY topic) AS share FROM character_terms
), topics AS (
    SELECT DISTINCT topic FROM shares
), common AS (
    SELECT a.topic AS topic_a, b.topic AS topic_b, a.share AS p, b.share AS q
    FROM shares a JOIN shares b USING (term)
)
SELECT a.topic AS topic_a, b.topic AS topic_b,
    (coalesce(sum(p * ln(2 * p / (p + q)) + q * ln(2 * q / (p + q))), 0)
        + (2 - coalesce(sum(p + q), 0)) * ln(2)) / 2 AS divergence
FROM topics a JOIN topics b ON a.topic < b.topic
LEFT JOIN common ON a.topic = common.topic_a AND b.topic = common.topic_b
GROUP BY a.topic, b.topic
