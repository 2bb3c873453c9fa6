-- uses: mapped_tracts, touching_tracts
WITH RECURSIVE high AS (
    SELECT tract_id, trip_count, total_pop
    FROM mapped_tracts
    QUALIFY 4 * (rank() OVER (ORDER BY trips_per_capita) - 1) >= 3 * count(*) OVER ()
), reach AS (
    SELECT tract_id, tract_id AS reached FROM high
    UNION
    SELECT reach.tract_id, neighbour_id
    FROM reach JOIN touching_tracts ON touching_tracts.tract_id = reached
    WHERE neighbour_id IN (SELECT tract_id FROM high)
)
SELECT
    tract_id, zone_id,
    count(*) OVER zones AS zone_tracts,
    (sum(trip_count) OVER zones)::BIGINT AS zone_trips,
    zone_trips / sum(total_pop) OVER zones AS zone_per_capita
FROM high JOIN (SELECT tract_id, min(reached) AS zone_id FROM reach GROUP BY ALL) USING (tract_id)
WINDOW zones AS (PARTITION BY zone_id)
