-- uses: run_day, append_index_bars
WITH history AS (
    SELECT h.*, h.observation_date = day AS today
    FROM (FROM index_observations UNION ALL BY NAME FROM append_index_bars) h
    JOIN run_day ON h.observation_date BETWEEN day - 362 AND day
), bars AS (
    SELECT *, max(high_value) OVER own AS year_high, min(low_value) OVER own AS year_low
    FROM history
    WINDOW own AS (PARTITION BY index_id)
    QUALIFY today AND row_number() OVER (PARTITION BY index_id, observation_date ORDER BY id) = 1
), rolled AS (
    SELECT i.* REPLACE (
        b.close_value AS current_value,
        i.current_value AS prior_close_value,
        (b.close_value - i.current_value)::DECIMAL(20, 2) AS change_value,
        b.high_value AS high_value,
        b.low_value AS low_value,
        b.year_high AS high_value_52_weeks,
        b.year_low AS low_value_52_weeks)
    FROM market_indexes i
    JOIN bars b ON b.index_id = i.id
    WHERE NOT i.inactive
)
SELECT *, true AS refreshed FROM rolled
UNION ALL
SELECT *, false FROM market_indexes ANTI JOIN rolled USING (id)
