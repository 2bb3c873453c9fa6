-- uses: tract_flows
WITH RECURSIVE hub AS (
    SELECT origin AS hub_id FROM tract_flows GROUP BY origin ORDER BY sum(trips) DESC, origin LIMIT 1
), reached (tract_id, hub_id, minutes) USING KEY (tract_id) AS (
    SELECT hub_id, hub_id, 0::DOUBLE FROM hub
    UNION ALL
    SELECT destination, last.hub_id, min(last.minutes + avg_trip_minutes)
    FROM reached AS last
    JOIN tract_flows ON origin = last.tract_id
    LEFT JOIN recurring.reached AS known ON known.tract_id = destination
    WHERE known.minutes IS NULL OR last.minutes + avg_trip_minutes < known.minutes
    GROUP BY destination, last.hub_id
)
SELECT tract_id, hub_id, minutes, avg_trip_minutes AS direct_minutes
FROM reached
LEFT JOIN tract_flows ON origin = hub_id AND destination = tract_id AND origin <> destination
