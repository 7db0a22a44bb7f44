SELECT stock_id AS id, max(high_price) AS high_price_52_weeks, min(low_price) AS low_price_52_weeks
FROM observations
WHERE observation_date BETWEEN DATE '2024-06-25' - 362 AND DATE '2024-06-25'
GROUP BY stock_id
