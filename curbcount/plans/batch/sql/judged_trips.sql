-- Every raw trip with the verdict of each cleaning rule.
SELECT
    *,
    pickup_census_tract IS NOT NULL AND dropoff_census_tract IS NOT NULL AS ok_tracts,
    (year(trip_start_timestamp) = 2017) IS TRUE AS ok_year,
    (trip_seconds > 0 AND trip_miles > 0) IS TRUE AS ok_positive,
    (fare >= 0 AND tips >= 0 AND trip_total > 0 AND trip_total >= fare) IS TRUE AS ok_money,
    (trip_seconds < 14400 AND trip_miles < 100 AND trip_total < 500) IS TRUE AS ok_limits,
    trip_miles / (nullif(trip_seconds, 0)::DOUBLE / 3600) AS speed_mph,
    (speed_mph > 1 AND speed_mph < 80) IS TRUE AS ok_speed,
    (pickup_census_tract BETWEEN 0 AND 99999999999) IS TRUE AS ok_tract_code,
    ok_tracts AND ok_year AND ok_positive AND ok_money AND ok_limits AND ok_speed
        AND ok_tract_code AS accepted,
    CASE WHEN ok_tract_code THEN printf('%011d', pickup_census_tract) END AS tract_id,
    CASE WHEN dropoff_census_tract BETWEEN 0 AND 99999999999
        THEN printf('%011d', dropoff_census_tract) END AS dropoff_id,
    month(trip_start_timestamp)::INTEGER AS month,
    CASE WHEN fare > 0 THEN tips / fare END AS tip_rate
FROM taxi_trips
