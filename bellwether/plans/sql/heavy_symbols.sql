SELECT received_at::DATE AS received_date, marketsymbol, count(*) AS estimated_rows,
    sum(count(*)) OVER (PARTITION BY received_date)::BIGINT AS day_rows
FROM bar_records
GROUP BY received_date, marketsymbol
QUALIFY 50 * estimated_rows > day_rows
