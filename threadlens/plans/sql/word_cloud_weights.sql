-- uses: distinct_threads, text_words
SELECT word, count(*) AS n_occurrences, count(*) / max(count(*)) OVER () AS weight
FROM distinct_threads JOIN text_words ON text = content
WHERE word NOT IN (SELECT word FROM stop_words) AND word NOT IN (
    'think', 'come', 'val', 'always', 'length', 'much', 'content', 'seeing', 'today', 'object',
    'talking', 'going', 'thing', 'dtype', 'now', 'wondered', 'know', 'seen', 'throughout'
)
GROUP BY word ORDER BY n_occurrences DESC, word LIMIT 200
