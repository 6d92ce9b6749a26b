-- uses: trend_features
SELECT trade_date,
    CASE WHEN ('0x' || md5('529:' || trade_date::VARCHAR)[:8])::BIGINT < 0.2 * 2 ^ 32
        THEN 'validation' ELSE 'train' END AS side,
    count(*) AS n_rows
FROM trend_features GROUP BY trade_date
