-- uses: stock_bars
WITH latest AS (
    FROM stock_bars
    WHERE observation_date <= DATE '2024-06-25'
    QUALIFY observation_date = max(observation_date) OVER (PARTITION BY stock_id)
), compared AS (
    SELECT
        s.id AS stock_id,
        unnest(['current_price', 'high_price', 'low_price', 'market_cap', 'high_market_cap', 'low_market_cap'])
            AS column_name,
        unnest([s.current_price, s.high_price, s.low_price, s.market_cap, s.high_market_cap, s.low_market_cap])
            ::DECIMAL(38, 4) AS stored_value,
        unnest([b.close_price, b.high_price, b.low_price, trunc(s.current_price * s.shares_outstanding)::DECIMAL(38, 4),
            trunc(s.high_price * s.shares_outstanding)::DECIMAL(38, 4),
            trunc(s.low_price * s.shares_outstanding)::DECIMAL(38, 4)]) AS expected_value
    FROM stocks s
    LEFT JOIN latest b ON b.stock_id = s.id
    WHERE NOT s.inactive
)
SELECT * FROM compared WHERE stored_value IS DISTINCT FROM expected_value
