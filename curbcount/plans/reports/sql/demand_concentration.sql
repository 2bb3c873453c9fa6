-- The Gini coefficient is taken as one less twice the area under the Lorenz curve.
-- uses: monthly_grid
WITH tracts AS (
    SELECT
        *,
        sum(trip_count) OVER (PARTITION BY month) AS all_trips,
        sum(trip_count) OVER (PARTITION BY month ORDER BY trip_count DESC, tract_id) - trip_count
            AS larger_trips,
        sum(trip_count) OVER (PARTITION BY month ORDER BY trip_count / total_pop, tract_id)
            AS curve
    FROM monthly_grid
    WHERE total_pop > 0
)
SELECT
    month,
    all_trips::BIGINT AS trips,
    count(*) FILTER (trip_count > 0) AS served_tracts,
    count(*) FILTER (2 * larger_trips < all_trips) AS tracts_for_half,
    max(trip_count) / all_trips AS top_tract_share,
    1 - sum(total_pop * (2 * curve - trip_count)) / sum(total_pop) / all_trips AS gini
FROM tracts
WHERE all_trips > 0
GROUP BY month, all_trips
