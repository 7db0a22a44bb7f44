-- uses: document_entries
SELECT s.id AS stock_id, e.observation_date, e.document_id, e.volume, e.open_price, e.high_price, e.low_price,
    e.close_price
FROM document_entries e
JOIN stocks s ON s.marketsymbol = e.marketsymbol AND NOT s.inactive
ANTI JOIN observations o ON o.stock_id = s.id AND o.observation_date = e.observation_date
WHERE e.valid
QUALIFY row_number() OVER (PARTITION BY s.id, e.observation_date ORDER BY e.fetched_at DESC, e.document_id DESC) = 1
