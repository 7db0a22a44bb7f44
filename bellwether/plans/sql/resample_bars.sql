-- uses: stock_bars
SELECT
    stock_id,
    grain,
    date_trunc(grain, observation_date)::DATE AS period_start,
    sum(volume)::BIGINT AS volume,
    arg_min(open_price, observation_date) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    arg_max(close_price, observation_date) AS close_price,
    count(*)::INT AS bar_count
FROM stock_bars, (VALUES ('week'), ('month')) grains (grain)
GROUP BY ALL
