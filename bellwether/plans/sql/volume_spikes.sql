-- uses: stock_bars
SELECT stock_id, observation_date, volume,
    median(volume) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS median_volume,
    volume / nullif(median_volume, 0) AS spike_ratio
FROM stock_bars
WHERE volume >= 0
WINDOW w AS (PARTITION BY stock_id ORDER BY observation_date)
QUALIFY row_number() OVER w > 20 AND median_volume > 0 AND volume > 3 * median_volume
