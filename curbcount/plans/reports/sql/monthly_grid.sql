-- Twelve rows for each census tract.
-- uses: annual_tract_demand, clean_trips
SELECT
    tract_id, month, total_pop,
    count(trip_total) AS trip_count,
    coalesce(sum(trip_total), 0) AS total_revenue
FROM (SELECT tract_id, total_pop, unnest(range(1, 13))::INTEGER AS month FROM annual_tract_demand)
LEFT JOIN clean_trips USING (tract_id, month)
GROUP BY ALL
