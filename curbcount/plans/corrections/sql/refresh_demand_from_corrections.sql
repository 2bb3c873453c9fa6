-- uses: judged_trips, accepted_corrections, clean_census
WITH corrected AS (
    SELECT tract_id, month, trip_seconds, trip_miles, trip_total, tip_rate
    FROM judged_trips ANTI JOIN trip_corrections USING (trip_id)
    WHERE accepted
    UNION ALL BY NAME
    SELECT * FROM accepted_corrections
), monthly AS (
    SELECT
        tract_id, month,
        count(*) AS trip_count,
        sum(trip_total) AS total_revenue,
        avg(trip_miles) AS avg_trip_miles,
        avg(trip_seconds) / 60 AS avg_trip_minutes,
        avg(trip_total) AS avg_trip_total,
        avg(tip_rate) AS avg_tip_rate
    FROM corrected
    GROUP BY ALL
)
SELECT
    tract_id, month, trip_count,
    trip_count / nullif(total_pop, 0) AS trips_per_capita,
    trip_count / nullif(households, 0) AS trips_per_household,
    total_revenue, avg_trip_miles, avg_trip_minutes, avg_trip_total, avg_tip_rate,
    clean_census.* EXCLUDE (tract_id)
FROM monthly JOIN clean_census USING (tract_id)
