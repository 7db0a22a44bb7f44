-- uses: latest_records, stock_bars
SELECT
    s.id AS stock_id,
    r.observation_date,
    if(b.id IS NULL, 'insert', 'update') AS action,
    r.record_id,
    b.id AS stored_id,
    b.close_price AS old_close_price,
    r.volume, r.open_price, r.high_price, r.low_price, r.close_price
FROM latest_records r
JOIN stocks s ON s.marketsymbol = r.marketsymbol AND NOT s.inactive
LEFT JOIN stock_bars b ON b.stock_id = s.id AND b.observation_date = r.observation_date
WHERE (r.volume = b.volume AND r.open_price = b.open_price AND r.high_price = b.high_price
    AND r.low_price = b.low_price AND r.close_price = b.close_price) IS NOT TRUE
