-- Pages without comments and scripts, with the entities of the page templates decoded. The statements built on
-- this use patterns that hold for those templates; tests of arbitrary markup use a parser instead.
SELECT
    page_id,
    symbol,
    fetched_at,
    regexp_replace(coalesce(html, ''), '(?is)<!--.*?-->|<script\b.*?</script>', '', 'g')
        .replace('&#58;', ':').replace('&nbsp;', chr(160)).replace('&amp;', '&') AS html
FROM quote_pages
