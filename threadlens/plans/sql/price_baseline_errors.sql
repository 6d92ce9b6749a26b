-- uses: price_trend_by_symbol
SELECT symbol, count(*) AS n_days, avg(stock_change ^ 2) AS mse, sqrt(mse) AS rmse,
    CASE WHEN count(DISTINCT open_price) > 1 THEN 1 - mse / var_pop(open_price) END AS r2
FROM price_trend_by_symbol GROUP BY symbol
