-- The distinct days of the price history that have a finite opening price.
SELECT DISTINCT symbol, trade_date, open_price FROM price_history WHERE isfinite(open_price)
