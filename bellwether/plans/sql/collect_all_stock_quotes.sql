-- uses: run_day, document_entries
SELECT marketsymbol, stock_id, document_id, observation_date, volume, open_price, high_price, low_price, close_price
FROM (SELECT marketsymbol, max(id) AS stock_id FROM stocks GROUP BY ALL)
JOIN document_entries USING (marketsymbol)
JOIN run_day ON observation_date = day
WHERE valid
QUALIFY row_number() OVER (PARTITION BY marketsymbol ORDER BY fetched_at DESC, document_id DESC) = 1
