-- uses: stock_bars
SELECT *, lag(close_price) OVER (PARTITION BY stock_id ORDER BY observation_date) AS previous_close
FROM stock_bars
WHERE close_price > 0
