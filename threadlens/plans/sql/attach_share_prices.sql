-- uses: distinct_threads, load_daily_quotes
SELECT comment_id, submission_id, new_date, trade_date, open_price, volume
FROM distinct_threads LEFT JOIN load_daily_quotes ON new_date = trade_date
