-- uses: stock_bars
SELECT
    b.stock_id,
    b.observation_date,
    trunc(b.close_price * s.shares_outstanding)::HUGEINT AS close_cap,
    trunc(b.high_price * s.shares_outstanding)::HUGEINT AS high_cap,
    trunc(b.low_price * s.shares_outstanding)::HUGEINT AS low_cap
FROM stock_bars b
JOIN stocks s ON s.id = b.stock_id AND NOT s.inactive
WHERE close_cap IS NOT NULL AND high_cap IS NOT NULL AND low_cap IS NOT NULL
