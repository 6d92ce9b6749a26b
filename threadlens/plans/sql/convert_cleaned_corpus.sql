-- uses: cleaned_threads
SELECT comment_id, nullif(content, '') AS content, score, nullif(comment_body, '') AS comment_body,
    comment_length, nullif(cleaned_comment, '') AS cleaned_comment, submission_sentiment,
    len(regexp_extract_all(t.cleaned_submission, '[^ ]+'))::INT AS n_submission_words,
    len(regexp_extract_all(t.cleaned_comment, '[^ ]+'))::INT AS n_comment_words
FROM cleaned_threads t
