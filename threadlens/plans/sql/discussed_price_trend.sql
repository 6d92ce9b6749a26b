-- uses: discussed_price_series
SELECT trade_date, open_price, lag(open_price) OVER (ORDER BY trade_date) AS previous_open,
    open_price - previous_open AS stock_change,
    CASE WHEN stock_change < 0 THEN 'down' ELSE 'up' END AS stock_trend
FROM discussed_price_series QUALIFY previous_open IS NOT NULL
