-- uses: stock_closes
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT stock_id, observation_date, close_price::DOUBLE AS close, (close_price - previous_close)::DOUBLE AS move,
        row_number() OVER (PARTITION BY stock_id ORDER BY observation_date) AS n
    FROM stock_closes
), smoothed AS (
    SELECT stock_id, observation_date, n, close AS ema_12, close AS ema_26, 0::DOUBLE AS gain, 0::DOUBLE AS loss
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT b.stock_id, b.observation_date, b.n,
        ema_12 + (close - ema_12) * 2 / 13,
        ema_26 + (close - ema_26) * 2 / 27,
        (gain * if(b.n <= 15, 14, 13) + greatest(move, 0)) / 14,
        (loss * if(b.n <= 15, 14, 13) + greatest(-move, 0)) / 14
    FROM smoothed a JOIN numbered b ON b.stock_id = a.stock_id AND b.n = a.n + 1
)
SELECT stock_id, observation_date, ema_12, ema_26, if(n >= 15, 100 * gain / nullif(gain + loss, 0), NULL) AS rsi_14
FROM smoothed
