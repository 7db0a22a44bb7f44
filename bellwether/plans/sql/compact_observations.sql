-- uses: stock_bars
SELECT
    stock_id, observation_date, b.id, b.volume, b.open_price, b.high_price, b.low_price, b.close_price,
    count(*) AS copies,
    bool_or((o.volume, o.open_price, o.high_price, o.low_price, o.close_price)
        IS DISTINCT FROM (b.volume, b.open_price, b.high_price, b.low_price, b.close_price)) AS conflicting
FROM stock_bars b
JOIN observations o USING (stock_id, observation_date)
GROUP BY ALL
