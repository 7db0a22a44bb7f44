-- uses: typed_records
SELECT *
FROM typed_records
WHERE valid
QUALIFY row_number() OVER (PARTITION BY marketsymbol, observation_date ORDER BY received_at DESC, record_id DESC) = 1
