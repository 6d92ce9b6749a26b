-- The distinct thread rows with both cleaned texts, both sentiments and the keyword flags.
-- uses: distinct_threads, text_labels
SELECT t.*,
    coalesce(post.cleaned, '') AS cleaned_submission,
    coalesce(post.sentiment, 'neutral') AS submission_sentiment,
    coalesce(reply.cleaned, '') AS cleaned_comment,
    coalesce(reply.sentiment, 'neutral') AS comment_sentiment,
    regexp_matches(cleaned_submission, 'movie|film|cinema|theater|ticket|screen')::INT AS is_movie,
    regexp_matches(
        cleaned_comment, 'avenger|spiderman|shang|widow|eternals|venom|wanda|vision|deadpool'
    )::INT AS in_topic
FROM distinct_threads t
LEFT JOIN text_labels post ON post.text = content
LEFT JOIN text_labels reply ON reply.text = comment_body
