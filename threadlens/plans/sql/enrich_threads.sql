-- uses: cleaned_threads, load_daily_quotes
SELECT comment_id, is_movie, in_topic, strftime(comment_time, '%a') AS comment_weekday,
    hour(comment_time)::INT AS comment_hour, trade_date, open_price
FROM cleaned_threads LEFT JOIN load_daily_quotes ON new_date = trade_date
