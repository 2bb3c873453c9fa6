-- uses: mapped_tracts
WITH corners AS (
    SELECT DISTINCT tract_id, point.lon, point.lat
    FROM (SELECT tract_id, unnest(flatten(flatten(geometry))) AS point FROM mapped_tracts)
    WHERE isfinite(point.lon) AND isfinite(point.lat)
)
SELECT DISTINCT own.tract_id, other.tract_id AS neighbour_id
FROM corners AS own JOIN corners AS other USING (lon, lat)
WHERE own.tract_id <> other.tract_id
