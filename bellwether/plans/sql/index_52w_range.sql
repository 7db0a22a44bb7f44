SELECT index_id AS id, max(high_value) AS high_value_52_weeks, min(low_value) AS low_value_52_weeks
FROM index_observations
WHERE observation_date BETWEEN DATE '2024-06-25' - 362 AND DATE '2024-06-25'
GROUP BY index_id
