-- uses: typed_records
-- The new ids are not fixed and are left out.
WITH versions AS (
    SELECT DISTINCT s.id AS stock_id, r.observation_date, r.volume, r.open_price, r.high_price, r.low_price,
        r.close_price
    FROM typed_records r
    JOIN stocks s ON s.marketsymbol = r.marketsymbol AND NOT s.inactive
    WHERE r.valid
)
SELECT *
FROM versions ANTI JOIN observations USING (stock_id, observation_date)
QUALIFY count(*) OVER (PARTITION BY stock_id, observation_date) = 1
