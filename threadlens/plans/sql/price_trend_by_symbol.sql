-- uses: usable_opens
SELECT symbol, trade_date, lag(trade_date) OVER days AS previous_date, open_price,
    open_price - lag(open_price) OVER days AS stock_change,
    CASE WHEN stock_change < 0 THEN 'down' ELSE 'up' END AS stock_trend
FROM usable_opens WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY previous_date IS NOT NULL
