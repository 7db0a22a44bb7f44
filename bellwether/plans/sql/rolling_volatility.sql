-- uses: stock_returns
SELECT stock_id, observation_date, log_return,
    stddev_samp(log_return) OVER (w ROWS 19 PRECEDING) * sqrt(252) AS volatility
FROM stock_returns
WINDOW w AS (PARTITION BY stock_id ORDER BY observation_date)
QUALIFY row_number() OVER w >= 20
