-- uses: active_members
WITH sets AS (SELECT index_id, stock_id, count(*) OVER (PARTITION BY index_id) AS size FROM active_members)
SELECT a.index_id, b.index_id AS other_index_id, count(*) AS shared_stocks,
    count(*) / (a.size + b.size - count(*)) AS overlap
FROM sets a JOIN sets b ON a.stock_id = b.stock_id AND a.index_id < b.index_id
GROUP BY a.index_id, b.index_id, a.size, b.size
HAVING 2 * count(*) >= a.size + b.size - count(*)
