-- uses: winning_corrections
SELECT
    trip_id, status, correction_id, published_at, trip_start_timestamp, pickup_census_tract,
    dropoff_census_tract, trip_seconds, trip_miles, fare, tips, trip_total
FROM (
    SELECT *, if(trip_id IN (SELECT trip_id FROM taxi_trips), 'corrected', 'added') AS status
    FROM winning_corrections
    UNION ALL BY NAME
    SELECT DISTINCT *, 'original' AS status
    FROM taxi_trips ANTI JOIN winning_corrections USING (trip_id)
)
