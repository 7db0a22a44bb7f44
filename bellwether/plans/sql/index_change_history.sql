-- uses: index_bars
SELECT
    index_id,
    observation_date,
    close_value,
    lag(close_value) OVER (PARTITION BY index_id ORDER BY observation_date) AS prior_close_value,
    (close_value - prior_close_value)::DECIMAL(20, 2) AS change_value
FROM index_bars
WHERE close_value IS NOT NULL
