-- uses: monthly_grid
WITH ranked AS (
    SELECT
        month,
        (row_number() OVER (PARTITION BY month ORDER BY trip_count / total_pop DESC, tract_id))
            ::INTEGER AS place,
        tract_id, trip_count,
        trip_count / total_pop AS trips_per_capita,
        trip_count / sum(trip_count) OVER (PARTITION BY month) AS trip_share
    FROM monthly_grid
    WHERE total_pop > 0 AND trip_count > 0
)
SELECT ranked.*, earlier.place AS previous_place
FROM ranked
LEFT JOIN ranked AS earlier
    ON earlier.tract_id = ranked.tract_id AND earlier.month = ranked.month - 1
WHERE ranked.place <= 10
