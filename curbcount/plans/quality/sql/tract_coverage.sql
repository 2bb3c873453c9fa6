-- uses: clean_census, tract_activity
WITH tracts AS (
    SELECT
        tract_id,
        coalesce(trip_count, 0) AS trip_count,
        coalesce(active_months, 0) AS active_months,
        coalesce(census_rows, 0) AS census_rows,
        geoid10 IS NOT NULL AS has_boundary,
        (len(flatten(flatten(geometry))) > 0) IS TRUE AS has_geometry
    FROM tract_activity
    FULL JOIN (SELECT tract_id, count(*) AS census_rows FROM clean_census GROUP BY ALL)
        USING (tract_id)
    FULL JOIN (SELECT geoid10 AS tract_id, * FROM tract_boundaries) USING (tract_id)
)
SELECT
    *,
    CASE
        WHEN trip_count = 0 THEN 'no_trips'
        WHEN census_rows = 0 THEN 'no_census'
        WHEN NOT has_boundary THEN 'no_boundary'
        WHEN NOT has_geometry THEN 'no_geometry'
        ELSE 'mappable'
    END AS status
FROM tracts
