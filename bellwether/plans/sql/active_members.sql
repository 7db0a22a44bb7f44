-- uses: listed_members
SELECT DISTINCT m.index_id, m.stock_id, s.shares_outstanding
FROM listed_members m
JOIN stocks s ON s.id = m.stock_id AND NOT s.inactive
