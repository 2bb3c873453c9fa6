-- uses: monthly_grid
SELECT
    tract_id, month, trip_count,
    trip_count - lag(trip_count) OVER months AS trip_change,
    trip_change / nullif(lag(trip_count) OVER months, 0) AS growth,
    avg(trip_count) OVER (months ROWS 2 PRECEDING) AS moving_mean,
    (sum(trip_count) OVER months)::BIGINT AS year_to_date,
    12 * trip_count / nullif(sum(trip_count) OVER (PARTITION BY tract_id), 0) AS seasonal_index
FROM monthly_grid
WINDOW months AS (PARTITION BY tract_id ORDER BY month)
