WITH checked AS (
    SELECT
        id,
        unnest([
            if(observation_date IS NULL, 'no_date', NULL),
            if(volume + open_price + high_price + low_price + close_price IS NULL, 'missing_value', NULL),
            if(open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0, 'not_positive', NULL),
            if(volume < 0, 'negative_volume', NULL),
            if(high_price < low_price, 'high_below_low', NULL),
            if(low_price <= high_price AND (open_price NOT BETWEEN low_price AND high_price
                OR close_price NOT BETWEEN low_price AND high_price), 'outside_range', NULL)
        ]) AS problem,
        stock_id,
        observation_date
    FROM observations
)
SELECT * FROM checked WHERE problem IS NOT NULL
