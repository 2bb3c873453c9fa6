-- uses: view_rows, drawable_tracts
WITH shapes AS (
    SELECT
        commarea,
        (min(west) + max(east)) / 2 AS longitude,
        (min(south) + max(north)) / 2 AS latitude,
        flatten(list(geometry ORDER BY geoid10)) AS geometry
    FROM drawable_tracts SEMI JOIN view_rows USING (geoid10)
    GROUP BY commarea
), measures AS (
    SELECT
        commarea,
        count(DISTINCT geoid10) AS tracts,
        count(*) AS demand_rows,
        sum(trip_count)::BIGINT AS trips,
        avg(log_household) AS avg_log_trips_per_household
    FROM view_rows JOIN drawable_tracts USING (geoid10)
    GROUP BY commarea
)
SELECT measures.*, longitude, latitude, geometry
FROM measures JOIN shapes ON measures.commarea IS NOT DISTINCT FROM shapes.commarea
