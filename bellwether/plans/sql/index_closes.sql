-- uses: index_bars
SELECT *, lag(close_value) OVER (PARTITION BY index_id ORDER BY observation_date) AS previous_close
FROM index_bars
WHERE close_value > 0
