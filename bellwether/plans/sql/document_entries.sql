-- uses: document_series
WITH entries AS (
    SELECT document_id, marketsymbol, fetched_at, e.key AS entry_key, arg_max_null(e.value, e.id) AS entry
    FROM document_series, json_each(series) e
    GROUP BY ALL
), texts AS (
    SELECT
        entries.* EXCLUDE (entry),
        arg_max_null(f.value ->> '$', f.id) FILTER (f.key = '5. volume') AS volume,
        arg_max_null(f.value ->> '$', f.id) FILTER (f.key = '1. open') AS open_price,
        arg_max_null(f.value ->> '$', f.id) FILTER (f.key = '2. high') AS high_price,
        arg_max_null(f.value ->> '$', f.id) FILTER (f.key = '3. low') AS low_price,
        arg_max_null(f.value ->> '$', f.id) FILTER (f.key = '4. close') AS close_price
    FROM entries
    LEFT JOIN json_each(entry) f ON true
    GROUP BY ALL
), typed AS (
    SELECT
        document_id,
        marketsymbol,
        fetched_at,
        try_cast(regexp_extract(entry_key, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS observation_date,
        try_cast(regexp_extract(volume, '^[0-9]{1,18}$') AS BIGINT) AS volume,
        try_cast(regexp_extract(COLUMNS('.*_price'), '^[0-9]{1,8}(\.[0-9]{1,4})?$') AS DECIMAL(18, 4)) AS "\0"
    FROM texts
)
SELECT
    *,
    observation_date IS NOT NULL AND volume + open_price + high_price + low_price + close_price IS NOT NULL AS valid
FROM typed
