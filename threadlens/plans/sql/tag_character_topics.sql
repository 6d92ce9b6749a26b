-- uses: distinct_threads, text_words
WITH phrases AS (
    SELECT text, word_no, word,
        word || ' ' || lead(word) OVER (PARTITION BY text ORDER BY word_no) AS pair
    FROM text_words
), matches AS (
    SELECT text, word_no, CASE
        WHEN word IN ('avenger', 'spiderman', 'eternals', 'venom', 'deadpool') THEN word
        WHEN word = 'shangchi' THEN 'shang-chi'
        WHEN pair IN ('black widow', 'wanda vision') THEN pair END AS topic
    FROM phrases
)
SELECT comment_id, submission_id, arg_min(topic, word_no) AS topic, min(word_no)::INT AS word_no
FROM distinct_threads JOIN matches ON text = content
WHERE matches.topic IS NOT NULL GROUP BY comment_id, submission_id
