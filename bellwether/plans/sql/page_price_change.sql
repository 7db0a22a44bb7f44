-- uses: visible_pages
WITH elements AS (
    SELECT
        page_id,
        symbol,
        regexp_extract_all(html, '(?s)<div class="quote-price(?: [^"]*)?">((?:<div>.*?</div>|.)*?)</div>', 1)[1]
            AS price_div,
        regexp_extract_all(html, '(?s)<div class="quote-change(?: [^"]*)?">(.*?)</div>', 1)[1] AS change_div
    FROM visible_pages
)
SELECT
    page_id,
    symbol,
    regexp_replace(price_div, '<[^>]*>|\$', '', 'g').regexp_replace('^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS price_text,
    try_cast(regexp_extract(replace(price_text, ',', ''), '^[0-9]{1,8}(\.[0-9]{1,4})?$') AS DECIMAL(18, 4)) AS price,
    regexp_replace(change_div, '<[^>]*>', '', 'g') AS change_text
FROM elements
