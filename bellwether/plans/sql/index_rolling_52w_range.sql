-- uses: index_bars
SELECT
    d.index_id,
    d.observation_date,
    max(o.high_value) AS high_value_52_weeks,
    min(o.low_value) AS low_value_52_weeks,
    arg_max(o.observation_date, (o.high_value, o.observation_date)) FILTER (o.high_value IS NOT NULL) AS high_date,
    arg_max(o.observation_date, (-o.low_value, o.observation_date)) FILTER (o.low_value IS NOT NULL) AS low_date
FROM index_bars d
JOIN index_observations o
    ON o.index_id = d.index_id AND o.observation_date BETWEEN d.observation_date - 362 AND d.observation_date
GROUP BY ALL
