-- uses: visible_pages
WITH labelled AS (
    SELECT *, regexp_extract(html, '(?s)<(?i:td)\b[^>]*>Shares Out\.:(<.*|$)') AS from_label FROM visible_pages
), cells AS (
    SELECT *, regexp_extract(from_label, '(?is)^.+?(<td\b[^>]*>.*?)(</td>|$)', 1) AS cell FROM labelled
), numbers AS (
    SELECT *, regexp_replace(cell, '<[^>]*>|,', '', 'g').regexp_extract('^[\s\pZ]*([0-9]{1,18})[\s\pZ]*$', 1) AS digits
    FROM cells
)
SELECT
    page_id,
    symbol,
    fetched_at,
    CASE WHEN from_label = '' THEN 'no_label' WHEN cell = '' THEN 'no_value' WHEN digits = '' THEN 'bad_number'
        ELSE 'ok' END AS status,
    try_cast(digits AS BIGINT) AS shares_outstanding
FROM numbers
