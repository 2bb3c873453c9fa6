-- The tracts that have a yearly rate and a boundary.
-- uses: annual_tract_demand
SELECT tract_id, trips_per_capita, trip_count, total_pop, geometry
FROM annual_tract_demand JOIN tract_boundaries ON tract_id = geoid10
WHERE trips_per_capita IS NOT NULL
