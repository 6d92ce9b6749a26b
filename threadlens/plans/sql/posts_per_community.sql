SELECT subreddit, count(*) AS n_rows, count(DISTINCT submission_id) AS n_posts
FROM submissions GROUP BY subreddit
