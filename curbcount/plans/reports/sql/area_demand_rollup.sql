-- uses: monthly_grid
WITH cells AS (
    SELECT commarea, monthly_grid.*
    FROM monthly_grid LEFT JOIN tract_boundaries ON tract_id = geoid10
), years AS (
    SELECT
        commarea, tract_id, total_pop, sum(trip_count) AS trip_count,
        sum(total_revenue) AS total_revenue
    FROM cells
    GROUP BY ALL
), levels AS (
    SELECT 'area_month' AS level, * FROM cells
    UNION ALL BY NAME SELECT 'area' AS level, * FROM years
    UNION ALL BY NAME SELECT 'month' AS level, * EXCLUDE (commarea) FROM cells
    UNION ALL BY NAME SELECT 'total' AS level, * EXCLUDE (commarea) FROM years
    UNION ALL BY NAME SELECT 'month' AS level, unnest(range(1, 13))::INTEGER AS month
    UNION ALL BY NAME SELECT 'total' AS level
)
SELECT
    level, commarea, month,
    count(tract_id) AS tracts,
    coalesce(sum(total_pop), 0) AS population,
    coalesce(sum(trip_count), 0)::BIGINT AS trip_count,
    coalesce(sum(total_revenue), 0) AS total_revenue,
    sum(trip_count) / nullif(sum(total_pop), 0) AS trips_per_capita
FROM levels
GROUP BY level, commarea, month
