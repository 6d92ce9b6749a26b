-- uses: usable_opens
WITH bounds AS (
    SELECT symbol, min(open_price) AS low, max(open_price) AS high FROM usable_opens GROUP BY symbol
)
SELECT symbol, trade_date, low, high,
    CASE WHEN high = low THEN 0 ELSE (open_price - low) / (high - low) END AS scaled,
    low + scaled * (high - low) AS restored
FROM usable_opens JOIN bounds USING (symbol)
