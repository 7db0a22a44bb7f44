-- uses: stock_bars
WITH paired AS (
    SELECT stock_id, observation_date, lag(observation_date) OVER w AS prior_date, close_price,
        lag(close_price) OVER w AS prior_close_price, close_price - prior_close_price AS move
    FROM stock_bars
    WHERE close_price IS NOT NULL
    WINDOW w AS (PARTITION BY stock_id ORDER BY observation_date)
)
SELECT * EXCLUDE (move),
    (round(move, 2) - if(abs(move) % 0.02 = 0.005, sign(move) * 0.01, 0))::DECIMAL(18, 4) AS change_price
FROM paired
