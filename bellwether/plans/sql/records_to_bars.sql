-- uses: typed_records
SELECT
    record_id, received_at, marketsymbol,
    CASE WHEN valid THEN 'ok' WHEN observation_date IS NULL THEN 'bad_date' ELSE 'bad_field' END AS status,
    observation_date, volume, open_price, high_price, low_price, close_price
FROM typed_records
