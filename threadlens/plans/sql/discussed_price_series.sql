-- uses: attach_share_prices
SELECT DISTINCT trade_date, open_price FROM attach_share_prices WHERE open_price IS NOT NULL
