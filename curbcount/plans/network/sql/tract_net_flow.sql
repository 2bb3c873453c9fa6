-- uses: judged_trips, annual_tract_demand
WITH ends AS (
    SELECT tract_id, month, true AS is_pickup, tract_id = dropoff_id AS is_internal
    FROM judged_trips WHERE accepted
    UNION ALL
    SELECT dropoff_id, month, false, false FROM judged_trips WHERE accepted
)
SELECT
    tract_id, month,
    count(*) FILTER (is_pickup) AS pickups,
    count(*) FILTER (NOT is_pickup) AS dropoffs,
    count(*) FILTER (is_internal) AS internal_trips,
    dropoffs - pickups AS net_inflow,
    net_inflow / count(*) AS imbalance,
    dropoffs / nullif(total_pop, 0) AS dropoffs_per_capita
FROM ends JOIN annual_tract_demand USING (tract_id)
GROUP BY tract_id, month, total_pop
