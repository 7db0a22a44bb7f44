SELECT 'stock' AS entity, id, symbol AS display_label, inactive FROM stocks
UNION ALL
SELECT 'index', id, short_name || ' ' || index_name, inactive FROM market_indexes
