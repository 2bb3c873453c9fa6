-- uses: judged_trips, clean_census
WITH monthly AS (
    SELECT
        year(trip_start_timestamp)::INTEGER AS year, tract_id, month,
        count(*) AS trip_count,
        sum(trip_total) AS total_revenue,
        avg(trip_miles) AS avg_trip_miles,
        avg(trip_seconds) / 60 AS avg_trip_minutes,
        avg(trip_total) AS avg_trip_total,
        avg(tip_rate) AS avg_tip_rate
    FROM judged_trips
    WHERE trip_start_timestamp IS NOT NULL
        AND ok_tracts AND ok_positive AND ok_money AND ok_limits AND ok_speed AND ok_tract_code
    GROUP BY ALL
)
SELECT
    year, tract_id, month, trip_count,
    trip_count / nullif(total_pop, 0) AS trips_per_capita,
    trip_count / nullif(households, 0) AS trips_per_household,
    total_revenue, avg_trip_miles, avg_trip_minutes, avg_trip_total, avg_tip_rate,
    clean_census.* EXCLUDE (tract_id)
FROM monthly JOIN clean_census USING (tract_id)
