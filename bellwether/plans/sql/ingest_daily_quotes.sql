-- uses: run_day, document_entries
-- The new ids are not fixed and are left out.
WITH quotes AS (
    SELECT DISTINCT s.id AS stock_id, e.observation_date, e.volume, e.open_price, e.high_price, e.low_price,
        e.close_price
    FROM document_entries e
    JOIN run_day ON e.observation_date = day
    JOIN stocks s ON s.marketsymbol = e.marketsymbol AND NOT s.inactive
    WHERE e.valid
)
SELECT *
FROM quotes ANTI JOIN observations USING (stock_id, observation_date)
QUALIFY count(*) OVER (PARTITION BY stock_id) = 1
