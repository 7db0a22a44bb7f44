-- uses: listed_members
SELECT
    m.index_id,
    sum(s.high_market_cap // 1000000)::DECIMAL(20, 2) AS high_value,
    sum(s.low_market_cap // 1000000)::DECIMAL(20, 2) AS low_value,
    sum(s.market_cap // 1000000)::DECIMAL(20, 2) AS close_value
FROM listed_members m
JOIN stocks s ON s.id = m.stock_id AND NOT s.inactive
WHERE s.market_cap IS NOT NULL AND s.high_market_cap IS NOT NULL AND s.low_market_cap IS NOT NULL
GROUP BY ALL
