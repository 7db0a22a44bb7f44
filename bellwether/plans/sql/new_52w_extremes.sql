WITH days AS (
    SELECT stock_id, observation_date, max(high_price) AS high, min(low_price) AS low,
        max(max(high_price)) OVER w AS old_high, min(min(low_price)) OVER w AS old_low
    FROM observations
    WHERE observation_date IS NOT NULL
    GROUP BY stock_id, observation_date
    WINDOW w AS (PARTITION BY stock_id ORDER BY observation_date
        RANGE BETWEEN INTERVAL 362 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT stock_id, observation_date, 'high' AS side, high AS price, old_high AS previous_extreme
FROM days WHERE high > old_high
UNION ALL
SELECT stock_id, observation_date, 'low', low, old_low FROM days WHERE low < old_low
