-- uses: mapped_tracts, touching_tracts
SELECT
    own.tract_id,
    count(other.tract_id) AS neighbours,
    own.trips_per_capita,
    avg(other.trips_per_capita) AS neighbour_mean,
    (own.trip_count + coalesce(sum(other.trip_count), 0))
        / (own.total_pop + coalesce(sum(other.total_pop), 0)) AS pooled_per_capita
FROM mapped_tracts AS own
LEFT JOIN touching_tracts USING (tract_id)
LEFT JOIN mapped_tracts AS other ON other.tract_id = neighbour_id
GROUP BY own.tract_id, own.trips_per_capita, own.trip_count, own.total_pop
