WITH listed AS (
    SELECT index_id, stock_id, count(*) AS wanted
    FROM index_members
    WHERE index_id IN (SELECT id FROM market_indexes WHERE NOT inactive)
        AND stock_id IN (SELECT id FROM stocks WHERE NOT inactive)
    GROUP BY ALL
), periods AS (
    SELECT *, coalesce(valid_from <= DATE '2024-06-26', true) AND coalesce(valid_to > DATE '2024-06-26', true) AS covers
    FROM index_member_periods
), judged AS (
    SELECT *, row_number() OVER by_id AS period_number,
        covers AND count(*) FILTER (covers) OVER by_id > coalesce(wanted, 0) AS surplus
    FROM periods LEFT JOIN listed USING (index_id, stock_id)
    WINDOW by_id AS (PARTITION BY index_id, stock_id ORDER BY id)
), lacking AS (
    SELECT index_id, stock_id, count(id) AS numbered, wanted - count(*) FILTER (covers) AS missing
    FROM listed LEFT JOIN periods USING (index_id, stock_id)
    GROUP BY index_id, stock_id, wanted
)
SELECT index_id, stock_id, period_number::INT AS period_number, valid_from,
    if(surplus, DATE '2024-06-26', valid_to) AS valid_to, if(surplus, 'closed', 'kept') AS action
FROM judged
UNION ALL
SELECT index_id, stock_id, (numbered + unnest(generate_series(1, missing)))::INT, DATE '2024-06-26', NULL, 'opened'
FROM lacking
