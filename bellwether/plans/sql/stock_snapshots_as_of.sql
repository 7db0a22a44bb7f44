-- uses: stock_bars, stock_change_history
WITH ranges AS (
    SELECT stock_id, max(high_price) AS high_price_52_weeks, min(low_price) AS low_price_52_weeks
    FROM observations
    WHERE observation_date BETWEEN DATE '2024-03-27' - 362 AND DATE '2024-03-27'
    GROUP BY ALL
)
SELECT
    c.stock_id, c.observation_date AS bar_date, c.close_price AS current_price, c.prior_close_price, c.change_price,
    b.high_price, b.low_price, r.high_price_52_weeks, r.low_price_52_weeks,
    try_cast(trunc(c.close_price * s.shares_outstanding) AS BIGINT) AS market_cap
FROM stock_change_history c
JOIN stock_bars b USING (stock_id, observation_date)
JOIN stocks s ON s.id = c.stock_id AND NOT s.inactive
LEFT JOIN ranges r ON r.stock_id = c.stock_id
WHERE c.observation_date <= DATE '2024-03-27'
QUALIFY c.observation_date = max(c.observation_date) OVER (PARTITION BY c.stock_id)
