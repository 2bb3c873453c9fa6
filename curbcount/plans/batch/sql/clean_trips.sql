-- uses: judged_trips
SELECT
    tract_id, trip_start_timestamp, month, trip_seconds::DOUBLE AS trip_seconds, trip_miles,
    fare, tips, trip_total, tip_rate
FROM judged_trips
WHERE accepted
