-- uses: listed_members, carried_bars
SELECT index_id, observation_date, count(*) AS stale_members, sum(close_cap // 1000000)::BIGINT AS stale_points,
    min(bar_date) AS oldest_bar_date
FROM listed_members JOIN carried_bars USING (stock_id)
WHERE bar_date < observation_date
GROUP BY ALL
