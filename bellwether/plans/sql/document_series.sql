-- Each document's last value under the series key.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS body
    FROM quote_documents
)
SELECT
    document_id,
    marketsymbol,
    fetched_at,
    body IS NULL AS malformed,
    (SELECT arg_max_null(if(e.type = 'OBJECT', e.value, NULL), e.id) FROM json_each(body) e
     WHERE e.key = 'Time Series (Daily)') AS series
FROM parsed
