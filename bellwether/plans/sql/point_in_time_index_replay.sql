-- uses: dated_holdings, dated_points
WITH levels AS (
    SELECT
        index_id,
        h.observation_date,
        sum(holding)::BIGINT AS member_count,
        sum(holding * high_points)::DECIMAL(20, 2) AS high_value,
        sum(holding * low_points)::DECIMAL(20, 2) AS low_value,
        sum(holding * close_points)::DECIMAL(20, 2) AS close_value
    FROM dated_holdings h
    ASOF JOIN dated_points p ON p.stock_id = h.stock_id AND p.observation_date <= h.observation_date
    GROUP BY ALL
)
SELECT index_id, observation_date, member_count,
    lag(close_value) OVER (PARTITION BY index_id ORDER BY observation_date) AS open_value,
    high_value, low_value, close_value
FROM levels
