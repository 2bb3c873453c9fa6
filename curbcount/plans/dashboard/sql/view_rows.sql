-- The demand rows with the expressions that the views use.
-- uses: tract_month_demand
SELECT
    demand.*,
    geoid10,
    log10(trips_per_capita + 0.01) AS log_capita,
    log10(trips_per_household + 0.01) AS log_household,
    floor(car_share / 0.05::DOUBLE + 1e-9)::INTEGER AS car_bin,
    floor(no_car_share / 0.128::DOUBLE + 1e-9)::INTEGER AS no_car_bin
FROM tract_month_demand AS demand LEFT JOIN tract_boundaries ON tract_id = geoid10
