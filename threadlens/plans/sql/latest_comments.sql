-- The latest fetch of every comment of the dump.
SELECT * FROM post_comments
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
