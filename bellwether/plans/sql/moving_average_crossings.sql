-- uses: stock_closes
WITH sums AS (
    SELECT stock_id, observation_date,
        sum(close_price) OVER (w ROWS 49 PRECEDING) AS short, sum(close_price) OVER (w ROWS 199 PRECEDING) AS long,
        4 * short > long AS above
    FROM stock_closes
    WINDOW w AS (PARTITION BY stock_id ORDER BY observation_date)
    QUALIFY row_number() OVER w >= 200
)
SELECT stock_id, observation_date, if(above, 'up', 'down') AS direction,
    short::DOUBLE / 50 AS average_50, long::DOUBLE / 200 AS average_200
FROM sums
QUALIFY above != lag(above) OVER (PARTITION BY stock_id ORDER BY observation_date)
