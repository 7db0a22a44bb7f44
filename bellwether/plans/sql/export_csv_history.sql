-- uses: stock_bars
SELECT
    stock_id,
    count(*) AS line_count,
    count(*) FILTER (
        stock_id >= 0 AND volume >= 0
        AND list_count(list_filter([open_price, high_price, low_price, close_price], lambda p: p >= 0 AND p < 1e8)) = 4
    ) AS loadable_lines,
    min(observation_date) AS first_date,
    max(observation_date) AS last_date
FROM stock_bars
GROUP BY stock_id
