-- The boundaries that have a point, with the box around their finite coordinates.
SELECT
    geoid10, commarea, geometry,
    list_min(lons) AS west, list_max(lons) AS east, list_min(lats) AS south, list_max(lats) AS north
FROM (
    SELECT
        *,
        flatten(flatten(geometry)) AS points,
        [p.lon FOR p IN points IF isfinite(p.lon)] AS lons,
        [p.lat FOR p IN points IF isfinite(p.lat)] AS lats
    FROM tract_boundaries
)
WHERE len(points) > 0
