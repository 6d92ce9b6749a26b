-- uses: post_grams
WITH ranked AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, gram))::INT AS slot, gram,
        count(*) AS n_occurrences
    FROM post_grams WHERE side = 'train' GROUP BY gram
)
SELECT * FROM ranked WHERE slot < 6000
UNION ALL
SELECT 0, '[UNK]', coalesce(sum(n_occurrences), 0)::BIGINT FROM ranked WHERE slot >= 6000
