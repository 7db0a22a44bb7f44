-- uses: calendar, dated_holdings, dated_points
WITH days AS (
    SELECT observation_date, lag(observation_date) OVER (ORDER BY observation_date) AS previous_date
    FROM calendar
    QUALIFY previous_date IS NOT NULL
), sides AS (
    SELECT index_id, stock_id, d.*, holding AS was, 0 AS now
    FROM dated_holdings h JOIN days d ON d.previous_date = h.observation_date
    UNION ALL
    SELECT index_id, stock_id, d.*, 0, holding
    FROM dated_holdings h JOIN days d ON d.observation_date = h.observation_date
), compared AS (
    SELECT index_id, stock_id, observation_date, previous_date, sum(was) AS was, sum(now) AS now FROM sides GROUP BY ALL
), valued AS (
    SELECT
        c.*,
        coalesce(close_points, 0) AS points,
        (sum(was * points) OVER whole_index)::BIGINT AS points_before,
        (sum(now * points) OVER whole_index)::BIGINT AS points_after
    FROM compared c
    ASOF LEFT JOIN dated_points p ON p.stock_id = c.stock_id AND p.observation_date <= c.previous_date
    WINDOW whole_index AS (PARTITION BY index_id, c.observation_date)
)
SELECT
    index_id,
    observation_date,
    count(*) FILTER (was = 0) AS joiners,
    count(*) FILTER (now = 0) AS leavers,
    points_before,
    points_after,
    sum(abs(now * points / points_after - was * points / points_before))
        FILTER (points_before > 0 AND points_after > 0) / 2 AS weight_turnover
FROM valued
GROUP BY index_id, observation_date, points_before, points_after
HAVING bool_or(was != now)
