-- uses: readable_legacy_rows
SELECT
    row_id,
    try_cast(saved ->> 'id' AS BIGINT) AS id,
    saved ->> 'name' AS index_name,
    saved ->> 'short_name' AS short_name,
    try_cast(saved ->> 'current_value' AS DECIMAL(20, 2)) AS current_value,
    try_cast(saved ->> if(layout <= 2, 'prior_value', 'prior_close_value') AS DECIMAL(20, 2)) AS prior_close_value,
    try_cast(saved ->> 'change_value' AS DECIMAL(20, 2)) AS change_value,
    try_cast(saved ->> 'high_value' AS DECIMAL(20, 2)) AS high_value,
    try_cast(saved ->> 'low_value' AS DECIMAL(20, 2)) AS low_value,
    try_cast(CASE WHEN layout = 13 THEN saved ->> 'high_value_52_weeks'
        WHEN layout >= 9 THEN saved ->> 'high_price_52_weeks' END AS DECIMAL(20, 2)) AS high_value_52_weeks,
    try_cast(CASE WHEN layout = 13 THEN saved ->> 'low_value_52_weeks'
        WHEN layout >= 9 THEN saved ->> 'low_price_52_weeks' END AS DECIMAL(20, 2)) AS low_value_52_weeks,
    try_cast(saved ->> 'inactive' AS BOOLEAN) AS inactive
FROM readable_legacy_rows
WHERE model_name = 'index'
