-- uses: cleaned_threads, text_words
SELECT comment_sentiment,
    (row_number() OVER (PARTITION BY comment_sentiment ORDER BY count(*) DESC, word))::INT AS rank,
    word, count(*) AS n_occurrences
FROM cleaned_threads JOIN text_words ON text = comment_body
GROUP BY comment_sentiment, word QUALIFY rank <= 10
