WITH trips AS (
    SELECT DISTINCT trip_id, pickup_census_tract, pickup_longitude AS x, pickup_latitude AS y
    FROM taxi_trips
), polygons AS (
    SELECT geoid10, generate_subscripts(geometry, 1) AS polygon, unnest(geometry) AS rings
    FROM tract_boundaries
), rings AS (
    SELECT geoid10, polygon, [p FOR p IN ring IF isfinite(p.lon) AND isfinite(p.lat)] AS points
    FROM (SELECT geoid10, polygon, unnest(rings) AS ring FROM polygons)
), edges AS (
    SELECT geoid10, polygon, if(a.lat < b.lat, a, b) AS south, if(a.lat < b.lat, b, a) AS north
    FROM (
        SELECT geoid10, polygon, unnest(points) AS a, unnest(points[2:] || points[:1]) AS b
        FROM rings
    )
), containing AS (
    SELECT trip_id, geoid10
    FROM trips JOIN edges ON south.lat <= y AND y < north.lat
    WHERE isfinite(x)
        AND x < south.lon + (north.lon - south.lon) * (y - south.lat) / (north.lat - south.lat)
    GROUP BY trip_id, geoid10, polygon
    HAVING count(*) % 2 = 1
)
SELECT
    trip_id, pickup_census_tract,
    min(geoid10) AS located_tract,
    CASE
        WHEN (isfinite(x) AND isfinite(y)) IS NOT TRUE THEN 'no_point'
        WHEN located_tract IS NULL THEN 'outside'
        WHEN pickup_census_tract IS NULL THEN 'recovered'
        WHEN printf('%011d', pickup_census_tract) = located_tract THEN 'agrees'
        ELSE 'differs'
    END AS verdict
FROM trips LEFT JOIN containing USING (trip_id)
GROUP BY trip_id, pickup_census_tract, x, y
