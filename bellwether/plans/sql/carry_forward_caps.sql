-- uses: carried_bars
SELECT stock_id, observation_date, bar_date, try_cast(close_cap AS BIGINT) AS market_cap,
    try_cast(high_cap AS BIGINT) AS high_market_cap, try_cast(low_cap AS BIGINT) AS low_market_cap
FROM carried_bars
