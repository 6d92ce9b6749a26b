-- uses: cleaned_threads
SELECT comment_id, submission_id, cleaned_submission, submission_sentiment,
    cleaned_comment, comment_sentiment
FROM cleaned_threads
