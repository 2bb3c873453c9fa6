-- uses: judged_trips
SELECT
    tract_id, month,
    count(*) AS trip_count,
    count(DISTINCT trip_id) AS distinct_ids,
    count(*) FILTER (delivery = 1) AS distinct_trips,
    sum(trip_total) AS total_revenue,
    sum(trip_total) FILTER (delivery = 1) AS distinct_revenue
FROM (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY taxi_id, trip_start_timestamp, pickup_census_tract, dropoff_census_tract,
                trip_seconds, trip_miles, trip_total
        ) AS delivery
    FROM judged_trips
    WHERE accepted
)
GROUP BY ALL
