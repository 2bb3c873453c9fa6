-- The marks of every grain that lie in the saved ranges. The mean of equal values is that value.
-- uses: view_rows
WITH grains AS (
    SELECT 'tract' AS grain, tract_id AS tract, NULL::INTEGER AS bin_index, * FROM view_rows
    UNION ALL SELECT 'boundary', geoid10, NULL, * FROM view_rows
    UNION ALL SELECT 'car_bin', NULL, car_bin, * FROM view_rows
    UNION ALL SELECT 'box', geoid10, no_car_bin, * FROM view_rows
)
SELECT
    grain, tract, bin_index,
    if(min(median_income) = max(median_income), min(median_income), avg(median_income))
        AS avg_median_income,
    if(min(no_car_share) = max(no_car_share), min(no_car_share), avg(no_car_share))
        AS avg_no_car_share,
    if(min(transit_share) = max(transit_share), min(transit_share), avg(transit_share))
        AS avg_transit_share,
    if(min(walk_share) = max(walk_share), min(walk_share), avg(walk_share))
        AS avg_walk_share,
    avg(log_capita) AS avg_log_trips_per_capita,
    avg(log_household) AS avg_log_trips_per_household,
    avg(trips_per_capita) AS avg_trips_per_capita,
    avg(trips_per_household) AS avg_trips_per_household,
    avg(bachelors_rate) AS avg_bachelors_rate,
    avg(total_pop) AS avg_total_pop,
    avg(avg_trip_miles) AS avg_trip_miles,
    avg(avg_trip_minutes) AS avg_trip_minutes,
    TRY_CAST(sum(total_pop) AS BIGINT) AS sum_total_pop,
    TRY_CAST(sum(households) AS BIGINT) AS sum_households,
    sum(trips_per_household) AS sum_trips_per_household,
    sum(tract_id::BIGINT)::BIGINT AS tract_id_sum,
    count(*) AS demand_rows
FROM grains
GROUP BY grain, tract, bin_index
HAVING avg_median_income BETWEEN 10980 AND 160833
    AND avg_no_car_share BETWEEN 0.01320361362056984e0 AND 0.74773413897280971e0
    AND avg_transit_share BETWEEN 0.045104086353122595e0 AND 0.7142857142857143e0
