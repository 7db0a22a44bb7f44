-- uses: active_members, stock_returns
WITH factors AS (
    SELECT
        index_id,
        observation_date,
        count(*) AS member_count,
        sum(close_price * shares_outstanding)::DOUBLE / sum(previous_close * shares_outstanding)::DOUBLE AS by_cap,
        avg(close_price::DOUBLE / previous_close::DOUBLE) AS equally
    FROM active_members JOIN stock_returns USING (stock_id)
    WHERE shares_outstanding > 0
    GROUP BY ALL
)
SELECT index_id, observation_date, member_count,
    1000 * product(by_cap) OVER w AS cap_weighted_level, 1000 * product(equally) OVER w AS equal_weighted_level
FROM factors
WINDOW w AS (PARTITION BY index_id ORDER BY observation_date)
