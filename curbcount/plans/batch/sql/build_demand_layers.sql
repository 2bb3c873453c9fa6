-- uses: clean_trips, clean_census, tract_month_demand
SELECT
    'taxi_cleaned' AS layer, count(*) AS row_count, 9 AS column_count,
    count(DISTINCT tract_id) AS tract_count, count(*) AS trips,
    coalesce(sum(trip_total), 0) AS revenue
FROM clean_trips
UNION ALL
SELECT 'census_cleaned', count(*), 14, count(DISTINCT tract_id), NULL, NULL FROM clean_census
UNION ALL
SELECT unnest(['taxi_census_tract_month', 'final_dataset_single_csv']), *
FROM (
    SELECT
        count(*), 23, count(DISTINCT tract_id), coalesce(sum(trip_count), 0)::BIGINT,
        coalesce(sum(total_revenue), 0)
    FROM tract_month_demand
)
