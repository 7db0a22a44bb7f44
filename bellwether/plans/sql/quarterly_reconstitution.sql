-- uses: stock_closes
WITH candidates AS (
    SELECT s.market, date_trunc('quarter', c.observation_date)::DATE AS quarter_start, c.stock_id,
        try_cast(trunc(arg_max(c.close_price * s.shares_outstanding, c.observation_date)) AS BIGINT) AS market_cap
    FROM stock_closes c
    JOIN stocks s ON s.id = c.stock_id AND NOT s.inactive AND s.shares_outstanding > 0
    GROUP BY ALL
), selected AS (
    SELECT *, row_number() OVER w::INT AS cap_rank
    FROM candidates
    WINDOW w AS (PARTITION BY market, quarter_start ORDER BY market_cap DESC, stock_id)
    QUALIFY 100 * (sum(market_cap) OVER w - market_cap) < 85 * sum(market_cap) OVER (PARTITION BY market, quarter_start)
)
SELECT *, NOT EXISTS (
    FROM selected earlier WHERE earlier.stock_id = now.stock_id
        AND earlier.quarter_start + INTERVAL 3 MONTH = now.quarter_start
) AS newcomer
FROM selected now
