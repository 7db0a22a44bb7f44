-- uses: index_history_replay, index_bars
SELECT
    index_id,
    observation_date,
    CASE WHEN s.id IS NULL THEN 'missing' WHEN r.index_id IS NULL THEN 'extra' ELSE 'differs' END AS status,
    s.close_value AS stored_close,
    r.close_value AS replayed_close,
    (r.close_value - s.close_value)::DECIMAL(20, 2) AS difference
FROM (FROM index_bars WHERE index_id IN (SELECT id FROM market_indexes WHERE NOT inactive)) s
FULL JOIN index_history_replay r USING (index_id, observation_date)
WHERE (s.close_value = r.close_value AND s.high_value = r.high_value AND s.low_value = r.low_value) IS NOT TRUE
