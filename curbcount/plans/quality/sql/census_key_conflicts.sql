-- uses: clean_census, tract_activity
SELECT
    tract_id,
    count(*) AS census_rows,
    count(DISTINCT clean_census) AS versions,
    min(total_pop) AS min_total_pop,
    max(total_pop) AS max_total_pop,
    (count(*) - 1) * coalesce(active_months, 0) AS extra_demand_rows,
    (count(*) - 1) * coalesce(trip_count, 0) AS extra_trips
FROM clean_census LEFT JOIN tract_activity USING (tract_id)
GROUP BY tract_id, active_months, trip_count
HAVING count(*) > 1
