-- uses: latest_comments
WITH folded AS (
    SELECT subreddit,
        translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM latest_comments
)
SELECT subreddit, count(*) AS n_comments,
    count(*) FILTER (regexp_matches(text, 'movie|film|cinema|theater|ticket|screen')) AS n_movie,
    count(*) FILTER (
        regexp_matches(text, 'avenger|spiderman|shang|widow|eternals|venom|wanda|vision|deadpool')
    ) AS n_in_topic,
    n_in_topic / n_comments AS in_topic_rate
FROM folded GROUP BY subreddit
