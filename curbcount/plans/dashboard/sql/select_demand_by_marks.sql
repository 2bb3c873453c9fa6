-- uses: state_rows
SELECT
    state_id, tract_id,
    count(*) AS demand_rows,
    sum(trip_count)::BIGINT AS trips,
    avg(trips_per_capita) AS avg_trips_per_capita
FROM state_rows
WHERE len(failed_sheets) = 0
GROUP BY ALL
