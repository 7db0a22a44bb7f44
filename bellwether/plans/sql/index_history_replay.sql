-- uses: listed_members, carried_bars
WITH levels AS (
    SELECT
        index_id,
        observation_date,
        sum(high_cap // 1000000)::DECIMAL(20, 2) AS high_value,
        sum(low_cap // 1000000)::DECIMAL(20, 2) AS low_value,
        sum(close_cap // 1000000)::DECIMAL(20, 2) AS close_value
    FROM listed_members JOIN carried_bars USING (stock_id)
    GROUP BY ALL
)
SELECT index_id, observation_date,
    lag(close_value) OVER (PARTITION BY index_id ORDER BY observation_date) AS open_value,
    high_value, low_value, close_value
FROM levels
