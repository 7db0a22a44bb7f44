-- uses: share_readings
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY reading_date)
        - row_number() OVER (PARTITION BY symbol, shares_outstanding ORDER BY reading_date) AS run
    FROM share_readings
)
SELECT
    symbol,
    min(reading_date) AS valid_from,
    lead(min(reading_date)) OVER (PARTITION BY symbol ORDER BY min(reading_date)) AS valid_to,
    max(reading_date) AS last_seen,
    shares_outstanding,
    count(*) AS readings
FROM runs
GROUP BY symbol, shares_outstanding, run
