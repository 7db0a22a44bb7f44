-- Assumes unique ids and filled required columns; those two rules have tests of their own.
WITH decimals AS (
    SELECT 'stocks' AS table_name, id, unnest([*COLUMNS('price')]) AS amount FROM stocks
    UNION ALL SELECT 'observations', id, unnest([*COLUMNS('price')]) FROM observations
    UNION ALL SELECT 'market_indexes', id, unnest([*COLUMNS('value')]) FROM market_indexes
)
SELECT DISTINCT table_name, id, 'precision' AS rule_name
FROM decimals WHERE amount % 0.01 != 0 OR abs(amount) >= 100000000
UNION ALL SELECT 'observations', id, 'orphan_stock' FROM observations WHERE stock_id NOT IN (SELECT id FROM stocks)
UNION ALL SELECT 'index_members', id, 'orphan_stock' FROM index_members WHERE stock_id NOT IN (SELECT id FROM stocks)
UNION ALL SELECT 'index_members', id, 'orphan_index' FROM index_members
    WHERE index_id NOT IN (SELECT id FROM market_indexes)
UNION ALL SELECT 'index_observations', id, 'orphan_index' FROM index_observations
    WHERE index_id NOT IN (SELECT id FROM market_indexes)
UNION ALL SELECT 'stocks', id, 'repeated_key' FROM stocks QUALIFY id > min(id) OVER (PARTITION BY marketsymbol)
UNION ALL SELECT 'observations', id, 'repeated_key' FROM observations WHERE observation_date IS NOT NULL
    QUALIFY id > min(id) OVER (PARTITION BY stock_id, observation_date)
UNION ALL SELECT 'index_observations', id, 'repeated_key' FROM index_observations WHERE observation_date IS NOT NULL
    QUALIFY id > min(id) OVER (PARTITION BY index_id, observation_date)
UNION ALL SELECT 'index_members', id, 'repeated_key' FROM index_members
    QUALIFY id > min(id) OVER (PARTITION BY index_id, stock_id)
UNION ALL SELECT 'stocks', id, 'too_long' FROM stocks
    WHERE length(market) > 10 OR length(symbol) > 20 OR length(marketsymbol) > 32 OR length(company) > 100
UNION ALL SELECT 'market_indexes', id, 'too_long' FROM market_indexes
    WHERE length(index_name) > 100 OR length(short_name) > 10
