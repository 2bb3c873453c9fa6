-- uses: clean_trips
WITH windows AS (
    SELECT
        tract_id,
        time_bucket(INTERVAL 15 MINUTE, trip_start_timestamp) - to_minutes(back) AS window_start,
        count(*) AS trips,
        sum(trip_total) AS revenue
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM clean_trips)
    GROUP BY ALL
)
SELECT
    tract_id,
    count(*) OVER (PARTITION BY tract_id) AS active_windows,
    trips AS peak_trips,
    window_start AS peak_start,
    revenue AS peak_revenue
FROM windows
QUALIFY row_number() OVER (PARTITION BY tract_id ORDER BY trips DESC, window_start) = 1
