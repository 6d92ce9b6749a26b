WITH typed AS (
    SELECT
        try(make_date(
            2000 + split_part(quote_date, '/', 3)::INT,
            split_part(quote_date, '/', 1)::INT,
            split_part(quote_date, '/', 2)::INT
        )) AS trade_date,
        CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
        CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
        volume
    FROM daily_quotes WHERE regexp_full_match(quote_date, '\d{1,2}/\d{1,2}/\d\d')
)
SELECT * FROM typed WHERE trade_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trade_date
    ORDER BY volume DESC NULLS LAST, open_price DESC NULLS LAST, close_price DESC NULLS LAST
) = 1
