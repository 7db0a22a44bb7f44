-- uses: run_day, document_series, document_entries
WITH days AS (
    SELECT
        document_id,
        bool_or(valid) FILTER (observation_date = day) AS usable,
        count(observation_date) AS day_count,
        min(observation_date) AS first_date,
        max(observation_date) AS last_date
    FROM document_entries, run_day
    GROUP BY ALL
)
SELECT
    document_id,
    CASE WHEN malformed THEN 'malformed' WHEN series IS NULL THEN 'no_series' WHEN usable IS NULL THEN 'no_date'
        WHEN usable THEN 'ok' ELSE 'bad_field' END AS status,
    coalesce(day_count, 0)::INT AS day_count,
    first_date,
    last_date,
    marketsymbol IN (SELECT marketsymbol FROM stocks WHERE NOT inactive) AS known_symbol
FROM document_series LEFT JOIN days USING (document_id)
