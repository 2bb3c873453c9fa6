-- uses: clean_census, tract_activity
WITH figures AS (
    SELECT * REPLACE (
        if(isfinite(median_income) AND median_income > 0, median_income, NULL) AS median_income,
        if(isfinite(income_per_capita) AND income_per_capita > 0, income_per_capita, NULL)
            AS income_per_capita
    )
    FROM clean_census
), tracts AS (
    -- The mean of equal values is that value.
    SELECT
        tract_id,
        if(
            min(COLUMNS(* EXCLUDE (tract_id))) = max(COLUMNS(* EXCLUDE (tract_id))),
            min(COLUMNS(* EXCLUDE (tract_id))),
            avg(COLUMNS(* EXCLUDE (tract_id)))
        ) AS "\0"
    FROM figures
    GROUP BY tract_id
)
SELECT
    tract_id,
    coalesce(trip_count, 0) AS trip_count,
    coalesce(active_months, 0) AS active_months,
    coalesce(trip_count, 0) / nullif(total_pop, 0) AS trips_per_capita,
    coalesce(trip_count, 0) / nullif(households, 0) AS trips_per_household,
    coalesce(total_revenue, 0) AS total_revenue,
    avg_trip_miles, avg_trip_minutes,
    tracts.* EXCLUDE (tract_id, commuters_16_over)
FROM tracts LEFT JOIN tract_activity USING (tract_id)
