-- uses: run_day, stock_bars, share_readings
WITH ranges AS (
    SELECT stock_id, max(high_price) AS high, min(low_price) AS low
    FROM observations JOIN run_day ON observation_date BETWEEN day - 362 AND day
    GROUP BY ALL
), rolled AS (
    SELECT s.* REPLACE (
        r.shares_outstanding AS shares_outstanding,
        b.close_price AS current_price,
        s.current_price AS prior_close_price,
        try_cast(round(move, 2) - if(abs(move) % 0.02 = 0.005, sign(move) * 0.01, 0) AS DECIMAL(18, 4)) AS change_price,
        b.high_price AS high_price,
        b.low_price AS low_price,
        ranges.high AS high_price_52_weeks,
        ranges.low AS low_price_52_weeks,
        try_cast(trunc(b.close_price * r.shares_outstanding) AS BIGINT) AS market_cap,
        try_cast(trunc(b.high_price * r.shares_outstanding) AS BIGINT) AS high_market_cap,
        try_cast(trunc(b.low_price * r.shares_outstanding) AS BIGINT) AS low_market_cap)
    FROM stocks s
    JOIN stock_bars b ON b.stock_id = s.id
    JOIN run_day ON b.observation_date = day
    JOIN share_readings r ON r.symbol = replace(s.symbol, '-', '.') AND r.reading_date = day
    JOIN ranges ON ranges.stock_id = s.id,
    LATERAL (SELECT b.close_price - s.current_price AS move)
    WHERE NOT s.inactive
)
SELECT *, true AS refreshed FROM rolled
UNION ALL
SELECT *, false FROM stocks ANTI JOIN rolled USING (id)
