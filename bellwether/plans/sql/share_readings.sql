-- uses: scrape_shares_outstanding
SELECT symbol, fetched_at::DATE - 1 AS reading_date, page_id, shares_outstanding
FROM scrape_shares_outstanding
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY symbol, reading_date ORDER BY fetched_at DESC, page_id DESC) = 1
