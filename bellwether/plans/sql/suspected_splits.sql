-- uses: share_count_periods, stock_closes
SELECT
    c.stock_id,
    c.observation_date AS split_date,
    a.shares_outstanding AS old_shares,
    b.shares_outstanding AS new_shares,
    new_shares / old_shares AS share_ratio,
    c.previous_close::DOUBLE / c.close_price::DOUBLE AS price_ratio
FROM share_count_periods a
JOIN share_count_periods b ON b.symbol = a.symbol AND b.valid_from = a.valid_to
JOIN stocks s ON replace(s.symbol, '-', '.') = a.symbol
JOIN stock_closes c ON c.stock_id = s.id AND c.observation_date > a.last_seen AND c.observation_date <= b.valid_from
WHERE old_shares > 0 AND new_shares > 0 AND (2 * new_shares >= 3 * old_shares OR 3 * new_shares <= 2 * old_shares)
    AND 100 * (c.previous_close * old_shares) BETWEEN 80 * (c.close_price * new_shares)
        AND 125 * (c.close_price * new_shares)
QUALIFY c.observation_date = min(c.observation_date) OVER (PARTITION BY c.stock_id, b.valid_from)
