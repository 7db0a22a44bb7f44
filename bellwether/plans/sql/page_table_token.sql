-- uses: visible_pages
WITH tables AS (
    SELECT *, regexp_extract(html, '(?s)<(?i:table)\b[^>]*\sid=["'']?detailedquote["''\s>].*?(</(?i:table)>|$)')
        AS detail
    FROM visible_pages
)
SELECT
    page_id,
    symbol,
    regexp_replace(detail, '<[^>]*>', '', 'g').regexp_replace('^[\s\pZ]+|[\s\pZ]+$', '', 'g')
        .string_split(' ').list_extract(23).regexp_replace('[^\pL\pN]', '', 'g') AS token,
    try_cast(regexp_extract(token, '^[0-9]{1,18}$') AS BIGINT) AS shares_outstanding
FROM tables
WHERE detail != ''
