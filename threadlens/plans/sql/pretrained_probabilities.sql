-- The pretrained network's class probabilities for every distinct text whose vector is not zero.
-- uses: text_words
WITH grams AS (
    SELECT text, word AS gram FROM text_words
    UNION ALL
    SELECT text, word || ' ' || lead(word) OVER (PARTITION BY text ORDER BY word_no) FROM text_words
), encoder AS (
    SELECT * FROM encoder_vectors
    WHERE len(vector) = 64 AND len([x FOR x IN vector IF isfinite(x)]) = 64
), units AS (
    SELECT * FROM sentiment_network
    WHERE len(in_weights) = 64 AND len(out_weights) = 3
        AND len([x FOR x IN [bias] || in_weights || out_weights IF isfinite(x)]) = 68
), entries AS (
    SELECT text, place, sum(vector[place]) AS total
    FROM grams JOIN encoder USING (gram), range(1, 65) places(place)
    WHERE text IN (SELECT unnest([content, comment_body]) FROM threads)
    GROUP BY text, place
), totals AS (
    SELECT text, list(total ORDER BY place) AS vector, sqrt(sum(total * total)) AS norm
    FROM entries GROUP BY text HAVING norm > 0
), odds AS (
    SELECT text, class, exp(sum(
        greatest(bias + list_dot_product(in_weights, vector) / norm, 0) * out_weights[class]
    )) AS odds
    FROM totals, units, range(1, 4) classes(class)
    GROUP BY text, class
)
SELECT text, class, odds / sum(odds) OVER (PARTITION BY text) AS probability FROM odds
