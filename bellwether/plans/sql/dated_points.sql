-- uses: market_cap_history
SELECT
    stock_id,
    observation_date,
    high_market_cap // 1000000 AS high_points,
    low_market_cap // 1000000 AS low_points,
    market_cap // 1000000 AS close_points
FROM market_cap_history
WHERE high_points IS NOT NULL AND low_points IS NOT NULL AND close_points IS NOT NULL
