-- uses: judged_trips
SELECT
    tract_id AS origin,
    dropoff_id AS destination,
    count(*) AS trips,
    sum(trip_total) AS revenue,
    avg(trip_miles) AS avg_trip_miles,
    avg(trip_seconds) / 60 AS avg_trip_minutes,
    count(*) / sum(count(*)) OVER (PARTITION BY tract_id) AS origin_share
FROM judged_trips
WHERE accepted AND dropoff_id IS NOT NULL
GROUP BY tract_id, dropoff_id
