-- uses: latest_submissions, text_words
WITH parts AS (
    SELECT subreddit, unnest([title, selftext]) AS text
    FROM latest_submissions WHERE subreddit IS NOT NULL
), counts AS (
    SELECT subreddit, word, count(*) AS tf FROM parts JOIN text_words USING (text) GROUP BY ALL
), weights AS (
    SELECT *, tf * (1 + ln(
        (SELECT 1 + count(DISTINCT subreddit) FROM parts) / (1 + count(*) OVER (PARTITION BY word))
    )) AS weight
    FROM counts
), scores AS (
    SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY subreddit)) AS score
    FROM weights
)
SELECT subreddit,
    (row_number() OVER (PARTITION BY subreddit ORDER BY round(score, 12) DESC, word))::INT AS rank,
    word, tf, score
FROM scores QUALIFY rank <= 10
