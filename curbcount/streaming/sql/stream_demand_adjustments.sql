-- uses: judged_trips, accepted_corrections
WITH sides AS (
    SELECT true AS is_old, tract_id, month, trip_total
    FROM judged_trips SEMI JOIN trip_corrections USING (trip_id)
    WHERE accepted
    UNION ALL
    SELECT false, tract_id, month, trip_total FROM accepted_corrections
)
SELECT
    tract_id, month,
    count(*) FILTER (is_old) AS trips_removed,
    count(*) FILTER (NOT is_old) AS trips_added,
    trips_added - trips_removed AS trip_change,
    coalesce(sum(trip_total) FILTER (is_old), 0) AS revenue_removed,
    coalesce(sum(trip_total) FILTER (NOT is_old), 0) AS revenue_added
FROM sides
GROUP BY tract_id, month
