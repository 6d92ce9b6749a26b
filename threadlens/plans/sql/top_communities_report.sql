-- uses: posts_per_community
SELECT (row_number() OVER (ORDER BY n_rows DESC, subreddit NULLS LAST))::INT AS rank,
    subreddit, n_rows
FROM posts_per_community QUALIFY rank <= 10
