WITH trimmed AS (
    SELECT *, trim(pickup_census_tract, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))
        AS pickup
    FROM text_trips
), numbered AS (
    SELECT *, TRY_CAST(split_part(pickup, '.', 1) AS BIGINT) AS code
    FROM trimmed
    WHERE regexp_full_match(pickup, '[+-]?[0-9]+(\.[0-9]*)?')
)
SELECT
    printf('%011d', code) AS tract_id,
    trip_start_timestamp,
    month(trip_start_timestamp)::INTEGER AS month,
    trip_seconds::DOUBLE AS trip_seconds,
    trip_miles, fare, tips, trip_total,
    CASE WHEN fare > 0 THEN tips / fare END AS tip_rate
FROM numbered
WHERE code BETWEEN 0 AND 99999999999
    AND dropoff_census_tract IS NOT NULL
    AND year(trip_start_timestamp) = 2017
    AND trip_seconds > 0 AND trip_seconds < 14400
    AND trip_miles > 0 AND trip_miles < 100
    AND fare >= 0 AND tips >= 0
    AND trip_total > 0 AND trip_total >= fare AND trip_total < 500
    AND trip_miles / (nullif(trip_seconds, 0)::DOUBLE / 3600) > 1
    AND trip_miles / (nullif(trip_seconds, 0)::DOUBLE / 3600) < 80
