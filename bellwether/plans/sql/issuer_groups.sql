WITH RECURSIVE names AS (
    SELECT id, nullif(marketsymbol, '') AS symbol,
        nullif(trim(regexp_replace(lower(company), '[ \t\n\r\f\v]+', ' ', 'g'), ' '), '') AS name
    FROM stocks
), links AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other FROM names a JOIN names b ON a.symbol = b.symbol OR a.name = b.name
), reached AS (
    SELECT id AS stock_id, id AS member FROM stocks
    UNION
    SELECT stock_id, other FROM reached JOIN links ON one = member
)
SELECT stock_id, min(member) AS issuer_id, count(*) AS listings, count(*) FILTER (NOT inactive) AS active_listings
FROM reached JOIN stocks ON id = member
GROUP BY ALL
