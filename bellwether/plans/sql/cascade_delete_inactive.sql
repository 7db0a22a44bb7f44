WITH gone_stocks AS (SELECT id FROM stocks WHERE inactive),
    gone_indexes AS (SELECT id FROM market_indexes WHERE inactive)
SELECT 'stocks' AS table_name, id, 'stock' AS cause FROM gone_stocks
UNION ALL SELECT 'market_indexes', id, 'index' FROM gone_indexes
UNION ALL SELECT 'observations', id, 'stock' FROM observations WHERE stock_id IN (FROM gone_stocks)
UNION ALL SELECT 'index_observations', id, 'index' FROM index_observations WHERE index_id IN (FROM gone_indexes)
UNION ALL
SELECT 'index_members', id,
    CASE WHEN index_id NOT IN (FROM gone_indexes) THEN 'stock' WHEN stock_id NOT IN (FROM gone_stocks) THEN 'index'
        ELSE 'both' END
FROM index_members
WHERE stock_id IN (FROM gone_stocks) OR index_id IN (FROM gone_indexes)
