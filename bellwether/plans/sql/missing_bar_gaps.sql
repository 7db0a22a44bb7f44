-- uses: calendar, stock_bars
SELECT
    s.id AS stock_id,
    min(c.observation_date) AS gap_start,
    max(c.observation_date) AS gap_end,
    count(*)::INT AS missing_days,
    gap_end = (SELECT max(observation_date) FROM calendar) AS still_open
FROM stocks s
CROSS JOIN calendar c
ASOF JOIN stock_bars b ON b.stock_id = s.id AND b.observation_date <= c.observation_date
WHERE NOT s.inactive AND b.observation_date != c.observation_date
GROUP BY s.id, b.observation_date
