-- uses: cleaned_threads, tag_character_topics
SELECT topic, submission_sentiment, count(*) AS n_rows,
    min(score) AS submission_score_min, max(score) AS submission_score_max,
    avg(score) AS submission_score_mean,
    min(comment_score) AS comment_score_min, max(comment_score) AS comment_score_max,
    avg(comment_score) AS comment_score_mean,
    min(comment_length) AS comment_length_min, max(comment_length) AS comment_length_max,
    avg(comment_length) AS comment_length_mean
FROM cleaned_threads JOIN tag_character_topics USING (comment_id)
GROUP BY topic, submission_sentiment
