-- uses: load_demand_csv
SELECT
    'demand' AS dataset,
    tract_id AS tract,
    count(*) FILTER (month BETWEEN 1 AND 12 OR month IS NULL) AS row_count,
    count(*) FILTER (month IS NULL) AS undated_rows,
    (max(month) FILTER (month BETWEEN 1 AND 12))::INTEGER AS last_month,
    NULL::BIGINT AS point_count
FROM load_demand_csv
GROUP BY tract_id
HAVING row_count > 0
UNION ALL
SELECT 'boundaries', geoid10, 1, NULL, NULL, coalesce(len(flatten(flatten(geometry))), 0)
FROM tract_boundaries
