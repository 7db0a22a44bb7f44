-- uses: calendar
-- How many periods of each known index and stock cover each trading day.
SELECT index_id, stock_id, observation_date, count(*) AS holding
FROM index_member_periods
JOIN calendar
    ON observation_date >= coalesce(valid_from, '-infinity') AND observation_date < coalesce(valid_to, 'infinity')
WHERE index_id IN (SELECT id FROM market_indexes)
GROUP BY ALL
