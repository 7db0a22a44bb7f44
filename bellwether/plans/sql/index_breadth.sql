-- uses: active_members, stock_closes
WITH days AS (
    SELECT
        index_id,
        observation_date,
        count(*) FILTER (close_price > previous_close) AS advancers,
        count(*) FILTER (close_price < previous_close) AS decliners,
        count(*) FILTER (close_price = previous_close) AS unchanged
    FROM active_members JOIN stock_closes USING (stock_id)
    WHERE previous_close IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(advancers - decliners) OVER (PARTITION BY index_id ORDER BY observation_date)::BIGINT
    AS advance_decline_line
FROM days
