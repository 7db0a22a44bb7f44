-- uses: page_price_change, stock_bars
WITH shown AS (
    SELECT p.symbol, fetched_at::DATE - 1 AS day, page_id, price
    FROM page_price_change p JOIN quote_pages USING (page_id)
    WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.symbol, day ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT b.stock_id, b.observation_date, p.page_id, b.close_price, p.price AS page_price
FROM stock_bars b
JOIN stocks s ON s.id = b.stock_id AND NOT s.inactive
JOIN shown p ON p.symbol = replace(s.symbol, '-', '.') AND p.day = b.observation_date
WHERE b.close_price IS NULL OR 100 * abs(b.close_price - p.price) > p.price
