-- uses: clean_trips
SELECT
    *,
    trip_count / sum(trip_count) OVER (PARTITION BY tract_id) AS tract_share,
    row_number() OVER (PARTITION BY tract_id ORDER BY trip_count DESC, weekday, hour) = 1 AS is_peak
FROM (
    SELECT
        tract_id,
        isodow(trip_start_timestamp)::INTEGER AS weekday,
        hour(trip_start_timestamp)::INTEGER AS hour,
        count(*) AS trip_count,
        sum(trip_total) AS total_revenue,
        3600 * sum(trip_miles) / sum(trip_seconds) AS speed_mph
    FROM clean_trips
    GROUP BY ALL
)
