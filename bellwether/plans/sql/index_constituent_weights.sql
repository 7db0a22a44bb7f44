-- uses: holdings
SELECT *, points / nullif(sum(points) OVER (PARTITION BY index_id), 0) AS weight,
    row_number() OVER (PARTITION BY index_id ORDER BY points DESC, stock_id)::INT AS weight_rank
FROM holdings
