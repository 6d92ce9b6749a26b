-- uses: post_grams, ngram_vocabulary
SELECT DISTINCT submission_id, coalesce(slot, 0) AS slot, side, coalesce(v.gram, '[UNK]') AS gram
FROM post_grams g LEFT JOIN ngram_vocabulary v ON g.gram = v.gram
