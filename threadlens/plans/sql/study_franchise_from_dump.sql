-- uses: latest_submissions, build_thread_extract, text_words, text_labels, load_daily_quotes
WITH parts AS (
    SELECT submission_id, unnest([1, 2]) AS part, unnest([title, selftext]) AS text
    FROM latest_submissions
), posts AS (
    SELECT submission_id, string_agg(word, ' ' ORDER BY part, word_no) AS words, sum(weight) AS tone
    FROM parts JOIN text_words USING (text) LEFT JOIN lexicon USING (word)
    GROUP BY submission_id
)
SELECT comment_id, submission_id,
    strftime(e.timestamp_init, '%Y-%m-%d %H:%M:%S') AS timestamp_init,
    strftime(e.timestamp_comment, '%Y-%m-%d %H:%M:%S') AS timestamp_comment,
    CASE sign(tone) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END
        AS submission_sentiment,
    coalesce(reply.sentiment, 'neutral') AS comment_sentiment,
    regexp_matches(words, 'movie|film|cinema|theater|ticket|screen')::INT AS is_movie,
    regexp_matches(
        coalesce(reply.cleaned, ''),
        'avenger|spiderman|shang|widow|eternals|venom|wanda|vision|deadpool'
    )::INT AS in_topic,
    hour(e.timestamp_comment)::INT AS comment_hour, trade_date, open_price
FROM build_thread_extract e
JOIN posts USING (submission_id)
LEFT JOIN text_labels reply ON reply.text = comment_body
LEFT JOIN load_daily_quotes ON trade_date = e.timestamp_init::DATE
WHERE regexp_matches(
    ' ' || words || ' ',
    ' (avenger|spiderman|shangchi|black widow|eternals|venom|wanda vision|deadpool) '
)
