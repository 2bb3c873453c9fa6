-- uses: judged_trips, tract_flows
WITH RECURSIVE plausible AS (
    SELECT tract_id AS origin, dropoff_id AS destination
    FROM judged_trips
    WHERE ok_year AND ok_positive AND ok_money AND ok_limits AND ok_speed
), scaled AS (
    SELECT 0 AS step, origin, destination, trips, leaving, arriving, trips::DOUBLE AS value
    FROM tract_flows
    JOIN (SELECT origin, count(*) AS leaving FROM plausible GROUP BY ALL) USING (origin)
    JOIN (SELECT destination, count(*) AS arriving FROM plausible GROUP BY ALL) USING (destination)
    UNION ALL
    SELECT
        step + 1, origin, destination, trips, leaving, arriving,
        value * if(
            step % 2 = 0,
            arriving / sum(value) OVER (PARTITION BY destination),
            leaving / sum(value) OVER (PARTITION BY origin)
        )
    FROM scaled
    WHERE step < 20
)
SELECT origin, destination, trips, value AS balanced_trips FROM scaled WHERE step = 20
