-- The lowest-id row of each stock and date.
SELECT *
FROM observations
WHERE observation_date IS NOT NULL
QUALIFY id = min(id) OVER (PARTITION BY stock_id, observation_date)
