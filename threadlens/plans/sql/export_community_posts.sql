SELECT nullif(author_id, '') AS author_id, nullif(title, '') AS title,
    nullif(selftext, '') AS selftext
FROM submissions WHERE subreddit = 'memes'
