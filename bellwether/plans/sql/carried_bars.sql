-- uses: priced_bars, calendar
-- Each stock's latest priced bar on every calendar date.
SELECT s.id AS stock_id, c.observation_date, p.observation_date AS bar_date, p.close_cap, p.high_cap, p.low_cap
FROM stocks s
CROSS JOIN calendar c
ASOF JOIN priced_bars p ON p.stock_id = s.id AND p.observation_date <= c.observation_date
