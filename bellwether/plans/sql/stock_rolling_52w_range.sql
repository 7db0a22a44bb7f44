SELECT DISTINCT stock_id, observation_date,
    max(high_price) OVER w AS high_price_52_weeks, min(low_price) OVER w AS low_price_52_weeks
FROM observations
WHERE observation_date IS NOT NULL
WINDOW w AS (PARTITION BY stock_id ORDER BY observation_date RANGE INTERVAL 362 DAYS PRECEDING)
