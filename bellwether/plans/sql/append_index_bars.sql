-- uses: run_day
-- The new ids are not fixed and are left out.
SELECT
    i.id AS index_id,
    day AS observation_date,
    i.current_value AS open_value,
    sum(s.high_market_cap // 1000000)::DECIMAL(20, 2) AS high_value,
    sum(s.low_market_cap // 1000000)::DECIMAL(20, 2) AS low_value,
    sum(s.market_cap // 1000000)::DECIMAL(20, 2) AS close_value
FROM run_day, market_indexes i
JOIN index_members m ON m.index_id = i.id
JOIN stocks s ON s.id = m.stock_id
WHERE NOT i.inactive AND NOT s.inactive
    AND s.market_cap IS NOT NULL AND s.high_market_cap IS NOT NULL AND s.low_market_cap IS NOT NULL
    AND NOT EXISTS (FROM index_observations o WHERE o.index_id = i.id AND o.observation_date = day)
GROUP BY ALL
