-- uses: listed_members
SELECT m.index_id, m.stock_id, sum(s.market_cap // 1000000)::BIGINT AS points
FROM listed_members m
JOIN stocks s ON s.id = m.stock_id AND NOT s.inactive
WHERE s.market_cap IS NOT NULL AND s.high_market_cap IS NOT NULL AND s.low_market_cap IS NOT NULL
GROUP BY ALL
