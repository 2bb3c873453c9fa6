-- uses: view_marks, drawable_tracts
SELECT
    geoid10, avg_log_trips_per_household, sum_households, sum_total_pop, sum_trips_per_household,
    avg_trip_miles, avg_trip_minutes, avg_median_income,
    (west + east) / 2 AS longitude, (south + north) / 2 AS latitude, geometry
FROM view_marks JOIN drawable_tracts ON tract = geoid10
WHERE grain = 'tract'
