-- uses: stock_bars, share_readings
SELECT
    b.stock_id,
    b.observation_date,
    r.page_id,
    r.shares_outstanding,
    try_cast(trunc(b.close_price * r.shares_outstanding) AS BIGINT) AS market_cap,
    try_cast(trunc(b.high_price * r.shares_outstanding) AS BIGINT) AS high_market_cap,
    try_cast(trunc(b.low_price * r.shares_outstanding) AS BIGINT) AS low_market_cap
FROM stock_bars b
JOIN stocks s ON s.id = b.stock_id
ASOF LEFT JOIN share_readings r ON r.symbol = replace(s.symbol, '-', '.') AND r.reading_date <= b.observation_date
