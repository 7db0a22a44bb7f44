WITH typed AS (
    SELECT
        record_id,
        received_at,
        marketsymbol,
        CASE WHEN observation_date SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})?'
            THEN try_cast(left(observation_date, 10) AS DATE) END AS observation_date,
        try_cast(regexp_extract(volume, '^[0-9]{1,18}$') AS BIGINT) AS volume,
        try_cast(regexp_extract(COLUMNS('.*_price'), '^[0-9]{1,8}(\.[0-9]{1,4})?$') AS DECIMAL(18, 4)) AS "\0"
    FROM bar_records
)
SELECT
    *,
    observation_date IS NOT NULL AND volume + open_price + high_price + low_price + close_price IS NOT NULL AS valid
FROM typed
