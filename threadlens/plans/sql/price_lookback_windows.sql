-- uses: usable_opens
SELECT symbol, trade_date, lag(open_price, 5) OVER days AS lag_5,
    lag(open_price, 4) OVER days AS lag_4, lag(open_price, 3) OVER days AS lag_3,
    lag(open_price, 2) OVER days AS lag_2, lag(open_price, 1) OVER days AS lag_1,
    open_price AS target
FROM usable_opens WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY lag_5 IS NOT NULL
