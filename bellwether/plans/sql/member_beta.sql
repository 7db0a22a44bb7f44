-- uses: active_members, stock_returns, index_closes
WITH index_returns AS (
    SELECT index_id, observation_date, ln(close_value::DOUBLE / previous_close::DOUBLE) AS index_return
    FROM index_closes
    WHERE abs(index_return) <= 0.3
)
SELECT
    index_id,
    stock_id,
    count(*) AS paired_days,
    covar_pop(log_return, index_return) / nullif(var_pop(index_return), 0) AS beta,
    covar_pop(log_return, index_return) / nullif(stddev_pop(log_return) * stddev_pop(index_return), 0) AS correlation
FROM active_members
JOIN stock_returns USING (stock_id)
JOIN index_returns USING (index_id, observation_date)
GROUP BY ALL
HAVING count(*) >= 30
