-- The winning corrections that pass the cleaning.
-- uses: winning_corrections
SELECT
    printf('%011d', pickup_census_tract) AS tract_id,
    month(trip_start_timestamp)::INTEGER AS month,
    trip_seconds, trip_miles, trip_total,
    CASE WHEN fare > 0 THEN tips / fare END AS tip_rate
FROM winning_corrections
WHERE pickup_census_tract BETWEEN 0 AND 99999999999
    AND dropoff_census_tract IS NOT NULL
    AND year(trip_start_timestamp) = 2017
    AND trip_seconds > 0 AND trip_seconds < 14400
    AND trip_miles > 0 AND trip_miles < 100
    AND fare >= 0 AND tips >= 0
    AND trip_total > 0 AND trip_total >= fare AND trip_total < 500
    AND trip_miles / (nullif(trip_seconds, 0)::DOUBLE / 3600) > 1
    AND trip_miles / (nullif(trip_seconds, 0)::DOUBLE / 3600) < 80
