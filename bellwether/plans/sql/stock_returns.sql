-- uses: stock_closes
SELECT *, ln(close_price::DOUBLE / previous_close::DOUBLE) AS log_return
FROM stock_closes
WHERE abs(log_return) <= 0.3
