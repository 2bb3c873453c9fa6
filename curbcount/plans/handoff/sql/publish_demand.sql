-- uses: tract_month_demand
SELECT * REPLACE (
    month::DECIMAL(2, 0) AS month,
    trip_count::DECIMAL(38, 0) AS trip_count,
    total_pop::DECIMAL(38, 0) AS total_pop,
    households::DECIMAL(38, 0) AS households,
    commuters_16_over::DECIMAL(38, 0) AS commuters_16_over
)
FROM tract_month_demand
