-- Every membership row of an active index, repeats included.
SELECT m.index_id, m.stock_id
FROM index_members m
JOIN market_indexes i ON i.id = m.index_id AND NOT i.inactive
