-- uses: annual_tract_demand
WITH tracts AS (
    SELECT
        *,
        row_number() OVER (ORDER BY median_income NULLS LAST, tract_id) - 1 AS i,
        if(median_income IS NULL, 0, 1 + 5 * i // nullif(count(median_income) OVER (), 0))::INTEGER
            AS quintile
    FROM annual_tract_demand
), quintiles AS (
    SELECT
        quintile,
        count(*) AS tracts,
        count(*) FILTER (trip_count = 0) AS unserved_tracts,
        min(median_income) AS min_income,
        max(median_income) AS max_income,
        sum(total_pop) AS population,
        sum(trip_count)::BIGINT AS trips
    FROM tracts
    GROUP BY quintile
)
SELECT
    *,
    trips / nullif(population, 0) AS trips_per_capita,
    population / nullif(sum(population) OVER (), 0) AS population_share,
    trips / nullif(sum(trips) OVER (), 0) AS trip_share
FROM quintiles
