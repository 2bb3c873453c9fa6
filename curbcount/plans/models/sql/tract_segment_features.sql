-- uses: clean_trips, annual_tract_demand
WITH timing AS (
    SELECT
        tract_id,
        avg((hour(trip_start_timestamp) NOT BETWEEN 5 AND 21)::INTEGER) AS night,
        avg((isodow(trip_start_timestamp) >= 6)::INTEGER) AS weekend
    FROM clean_trips
    GROUP BY tract_id
), measures AS (
    SELECT
        tract_id,
        log10(trips_per_capita + 0.01) AS z_demand,
        avg_trip_miles AS z_miles,
        night AS z_night,
        weekend AS z_weekend,
        transit_share AS z_transit,
        no_car_share AS z_no_car,
        children_share AS z_children,
        bachelors_rate AS z_bachelors
    FROM annual_tract_demand JOIN timing USING (tract_id)
    WHERE trips_per_capita > 0
)
SELECT
    tract_id,
    coalesce(
        (COLUMNS('z_.*') - avg(COLUMNS('z_.*')) OVER ())
            / nullif(stddev_pop(COLUMNS('z_.*')) OVER (), 0),
        0
    ) AS "\0"
FROM measures
