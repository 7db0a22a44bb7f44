-- uses: stock_bars
WITH counted AS (
    SELECT s.market AS place, strftime(b.observation_date, '%Y-%m') AS month, b.stock_id, b.volume, b.close_price
    FROM stock_bars b JOIN stocks s ON s.id = b.stock_id
    WHERE b.close_price > 0 AND b.volume > 0
)
SELECT
    ['market_month', 'market', 'month', 'total'][grouping(place, month) + 1] AS grain,
    coalesce(place, 'ALL') AS market,
    coalesce(month, 'ALL') AS month_label,
    count(*) AS bar_count,
    count(DISTINCT stock_id) AS stock_count,
    sum(volume)::BIGINT AS volume,
    sum(close_price * volume) AS turnover
FROM counted
GROUP BY CUBE (place, month)
HAVING count(*) > 0
