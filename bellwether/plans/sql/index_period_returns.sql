-- uses: index_closes
WITH months AS (
    SELECT index_id, date_trunc('month', observation_date)::DATE AS month_start,
        arg_max(close_value, observation_date) AS close_value
    FROM index_closes
    WHERE index_id IN (SELECT id FROM market_indexes WHERE NOT inactive)
    GROUP BY ALL
)
SELECT m.*, m.close_value / a.close_value - 1 AS month_return, m.close_value / b.close_value - 1 AS ytd_return,
    m.close_value / c.close_value - 1 AS year_return
FROM months m
ASOF LEFT JOIN index_closes a ON a.index_id = m.index_id AND a.observation_date < m.month_start
ASOF LEFT JOIN index_closes b
    ON b.index_id = m.index_id AND b.observation_date < date_trunc('year', m.month_start)::DATE
ASOF LEFT JOIN index_closes c
    ON c.index_id = m.index_id AND c.observation_date < (m.month_start - INTERVAL 11 MONTH)::DATE
