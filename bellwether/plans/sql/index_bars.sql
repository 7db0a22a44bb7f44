-- The lowest-id row of each index and date.
SELECT *
FROM index_observations
WHERE observation_date IS NOT NULL
QUALIFY id = min(id) OVER (PARTITION BY index_id, observation_date)
