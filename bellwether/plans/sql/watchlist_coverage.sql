-- uses: watchlist_lines
SELECT
    l.*,
    CASE WHEN s.id IS NULL THEN 'unknown' WHEN s.inactive THEN 'inactive' ELSE 'active' END AS status,
    s.id AS stock_id,
    l.line_number > min(l.line_number) OVER (PARTITION BY l.list_id, l.marketsymbol) AS repeated
FROM watchlist_lines l
LEFT JOIN stocks s ON s.marketsymbol = l.marketsymbol
QUALIFY row_number() OVER (PARTITION BY l.list_id, l.line_number ORDER BY s.inactive, s.id DESC) = 1
