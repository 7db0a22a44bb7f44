-- uses: readable_legacy_rows
WITH rows AS (
    SELECT *,
        if(model_name = 'observation', '_price', '_value') AS unit,
        if(model_name = 'observation' AND layout <= 6 OR model_name = 'member' AND layout <= 5, '_id_id', '_id') AS ref
    FROM readable_legacy_rows
    WHERE model_name IN ('observation', 'index_observation', 'member')
)
SELECT
    row_id,
    model_name,
    try_cast(saved ->> 'id' AS BIGINT) AS id,
    try_cast(saved ->> ('stock' || ref) AS BIGINT) AS stock_id,
    try_cast(saved ->> ('index' || ref) AS BIGINT) AS index_id,
    try_cast(left(saved ->> 'observation_date', 10) AS DATE) AS observation_date,
    try_cast(saved ->> 'volume' AS BIGINT) AS volume,
    try_cast(saved ->> ('open' || unit) AS DECIMAL(22, 4)) AS open_value,
    try_cast(saved ->> ('high' || unit) AS DECIMAL(22, 4)) AS high_value,
    try_cast(saved ->> ('low' || unit) AS DECIMAL(22, 4)) AS low_value,
    try_cast(saved ->> ('close' || unit) AS DECIMAL(22, 4)) AS close_value
FROM rows
