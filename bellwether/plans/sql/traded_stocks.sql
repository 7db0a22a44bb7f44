-- uses: listed_members
WITH traded AS (
    SELECT DISTINCT index_id, stock_id, date_trunc('month', observation_date)::DATE AS month_start
    FROM listed_members JOIN observations USING (stock_id)
    WHERE volume > 0 AND observation_date IS NOT NULL
)
SELECT m.index_id, m.month_start, count(*) FILTER (t.month_start = m.month_start) AS traded_stocks,
    count(DISTINCT t.stock_id) AS traded_to_date
FROM (SELECT DISTINCT index_id, month_start FROM traded) m
JOIN traded t ON t.index_id = m.index_id AND t.month_start <= m.month_start
GROUP BY ALL
