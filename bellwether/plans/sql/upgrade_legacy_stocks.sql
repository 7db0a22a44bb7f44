-- uses: readable_legacy_rows
SELECT
    row_id,
    try_cast(saved ->> 'id' AS BIGINT) AS id,
    if(layout <= 3, '', saved ->> 'market') AS market,
    saved ->> 'symbol' AS symbol,
    if(layout <= 3, '', saved ->> 'marketsymbol') AS marketsymbol,
    saved ->> 'company' AS company,
    if(layout = 1, 0, try_cast(saved ->> 'shares_outstanding' AS BIGINT)) AS shares_outstanding,
    try_cast(saved ->> 'current_price' AS DECIMAL(18, 4)) AS current_price,
    try_cast(saved ->> if(layout <= 2, 'prior_price', 'prior_close_price') AS DECIMAL(18, 4)) AS prior_close_price,
    try_cast(saved ->> 'change_price' AS DECIMAL(18, 4)) AS change_price,
    try_cast(if(layout <= 2, '0', saved ->> 'high_price') AS DECIMAL(18, 4)) AS high_price,
    try_cast(if(layout <= 2, '0', saved ->> 'low_price') AS DECIMAL(18, 4)) AS low_price,
    try_cast(saved ->> 'high_price_52_weeks' AS DECIMAL(18, 4)) AS high_price_52_weeks,
    try_cast(saved ->> 'low_price_52_weeks' AS DECIMAL(18, 4)) AS low_price_52_weeks,
    try_cast(split_part(
        CASE layout WHEN 1 THEN '0' WHEN 2 THEN saved ->> 'current_mktcap' ELSE saved ->> 'market_cap' END, '.', 1
    ) AS BIGINT) AS market_cap,
    if(layout <= 9, NULL, try_cast(split_part(saved ->> 'high_market_cap', '.', 1) AS BIGINT)) AS high_market_cap,
    if(layout <= 9, NULL, try_cast(split_part(saved ->> 'low_market_cap', '.', 1) AS BIGINT)) AS low_market_cap,
    saved ->> 'logo' AS logo,
    try_cast(saved ->> 'inactive' AS BOOLEAN) AS inactive
FROM readable_legacy_rows
WHERE model_name = 'stock'
