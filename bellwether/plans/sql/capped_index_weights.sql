-- uses: holdings
-- Cuts the largest holdings to the limit one by one, until the next fits within it.
WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY index_id ORDER BY points DESC, stock_id) - 1 AS larger,
        sum(points) OVER (PARTITION BY index_id ORDER BY points, stock_id DESC) AS rest,
        (1 - 0.15 * larger)::DOUBLE / rest AS k
    FROM holdings
    WHERE points > 0
)
SELECT
    index_id,
    stock_id,
    points / sum(points) OVER w AS raw_weight,
    if(count(*) OVER w <= 6, 1 / count(*) OVER w,
        least(0.15, points * arg_min(k, larger) FILTER (k * points <= 0.15) OVER w)) AS capped_weight
FROM ranked
WINDOW w AS (PARTITION BY index_id)
