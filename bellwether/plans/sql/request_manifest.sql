WITH requests AS (
    SELECT 'daily' AS request_kind, id AS stock_id, marketsymbol AS request_symbol,
        'https://feed.example/query?function=TIME_SERIES_DAILY&symbol={}&outputsize=compact' AS template
    FROM stocks WHERE NOT inactive
    UNION ALL
    SELECT 'full', max(id), marketsymbol,
        'https://feed.example/query?function=TIME_SERIES_DAILY&symbol={}&outputsize=full'
    FROM stocks GROUP BY marketsymbol
    UNION ALL
    SELECT 'page', id, replace(symbol, '-', '.'), 'https://pages.example/quote?symbol={}'
    FROM stocks WHERE NOT inactive
)
SELECT
    * EXCLUDE (template),
    replace(template, '{}', url_encode(request_symbol).replace('%20', '+').replace('%2A', '*').replace('~', '%7E'))
        AS url
FROM requests
