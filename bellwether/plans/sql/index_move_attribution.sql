-- uses: listed_members, priced_bars
WITH points AS (
    SELECT stock_id,
        arg_max(close_cap // 1000000, observation_date) FILTER (observation_date <= DATE '2023-12-29') AS at_start,
        arg_max(close_cap // 1000000, observation_date) AS at_end
    FROM priced_bars
    WHERE observation_date <= DATE '2024-06-25'
    GROUP BY ALL
)
SELECT index_id, stock_id, sum(coalesce(at_start, 0))::BIGINT AS start_points, sum(at_end)::BIGINT AS end_points,
    end_points - start_points AS contribution
FROM listed_members JOIN points USING (stock_id)
GROUP BY index_id, stock_id
