WITH cells AS (
    SELECT
        date_trunc('month', trip_start_timestamp)::DATE AS start_month,
        unnest(['pickup_census_tract', 'dropoff_census_tract', 'trip_seconds', 'trip_miles', 'fare',
            'tips', 'trip_total']) AS column_name,
        unnest([pickup_census_tract, dropoff_census_tract, trip_seconds, trip_miles, fare, tips,
            trip_total]::DOUBLE[]) AS value
    FROM taxi_trips
)
SELECT
    start_month, column_name,
    count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (NOT isfinite(value)) AS non_finite_count,
    count(*) FILTER (isfinite(value) AND value < 0) AS negative_count,
    count(*) FILTER (value = 0) AS zero_count,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS mean_value
FROM cells
GROUP BY start_month, column_name
