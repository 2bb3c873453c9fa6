-- The clean trips of each pickup tract.
-- uses: clean_trips
SELECT
    tract_id,
    count(*) AS trip_count,
    count(DISTINCT month)::INTEGER AS active_months,
    sum(trip_total) AS total_revenue,
    avg(trip_miles) AS avg_trip_miles,
    avg(trip_seconds) / 60 AS avg_trip_minutes
FROM clean_trips
GROUP BY tract_id
