-- uses: stock_closes, index_closes
-- Falls are compared by 24 exact decimal places.
WITH closes AS (
    SELECT 'stock' AS entity, stock_id AS id, observation_date AS day, (close_price * 10000::BIGINT)::HUGEINT AS close
    FROM stock_closes
    UNION ALL
    SELECT 'index', index_id, observation_date, (close_value * 100)::HUGEINT FROM index_closes
), worst AS (
    FROM (SELECT *, max(close) OVER (PARTITION BY entity, id ORDER BY day) AS peak FROM closes)
    QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY close * 1_000000_000000_000000_000000 // peak, day) = 1
)
SELECT
    w.entity,
    w.id,
    1 - w.close / w.peak AS max_drawdown,
    max(c.day) FILTER (c.day < w.day AND c.close = w.peak) AS peak_date,
    if(w.close < w.peak, w.day, NULL) AS trough_date,
    min(c.day) FILTER (w.close < w.peak AND c.day > w.day AND c.close >= w.peak) AS recovery_date
FROM worst w JOIN closes c USING (entity, id)
GROUP BY ALL
