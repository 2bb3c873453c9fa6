-- uses: judged_trips
SELECT
    tract_id,
    trip_start_timestamp::DATE AS trip_date,
    count(*) AS trip_count,
    sum(trip_total) AS total_revenue,
    min(trip_start_timestamp) AS first_start,
    max(trip_start_timestamp) AS last_start
FROM (SELECT DISTINCT ON (trip_id) * FROM judged_trips WHERE accepted)
GROUP BY ALL
