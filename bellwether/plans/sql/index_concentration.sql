-- uses: holdings
WITH ranked AS (
    SELECT *, row_number() OVER w AS place, sum(points) OVER w AS reached,
        sum(points) OVER (PARTITION BY index_id) AS total
    FROM holdings
    WHERE points > 0
    WINDOW w AS (PARTITION BY index_id ORDER BY points DESC, stock_id)
)
SELECT
    index_id,
    count(*) AS holdings,
    sum(points)::BIGINT AS total_points,
    sum(points / total) FILTER (place <= 5) AS top_five_weight,
    sum((points / total) ** 2) AS squared_weight_sum,
    min(place) FILTER (2 * reached >= total) AS holdings_to_half
FROM ranked
GROUP BY ALL
