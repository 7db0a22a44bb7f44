-- uses: stock_closes, suspected_splits
SELECT c.stock_id, c.observation_date, coalesce(product(s.share_ratio), 1) AS factor,
    c.close_price::DOUBLE / factor AS adjusted_close, c.volume * factor AS adjusted_volume
FROM stock_closes c
LEFT JOIN suspected_splits s ON s.stock_id = c.stock_id AND s.split_date > c.observation_date
GROUP BY c.stock_id, c.observation_date, c.close_price, c.volume
