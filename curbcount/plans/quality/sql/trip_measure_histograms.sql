-- uses: judged_trips
WITH cells AS (
    SELECT
        accepted,
        unnest(['trip_seconds', 'trip_miles', 'trip_total', 'speed_mph']) AS measure,
        unnest([trip_seconds, trip_miles, trip_total, speed_mph]::DOUBLE[]) AS value,
        unnest([300, 0.5, 5, 5]::DOUBLE[]) AS width
    FROM judged_trips
    WHERE ok_tracts AND ok_year AND ok_positive AND ok_money
), binned AS (
    SELECT *, least(floor(value / width + 1e-9), 1000)::INTEGER AS bin_index
    FROM cells
    WHERE isfinite(value)
)
SELECT
    measure, bin_index, bin_index * width AS bin_lower,
    count(*) AS trips,
    count(*) FILTER (accepted) AS kept_trips
FROM binned
GROUP BY measure, bin_index, width
