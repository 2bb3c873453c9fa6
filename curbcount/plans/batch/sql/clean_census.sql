-- uses: judged_census
SELECT
    tract_id,
    coalesce(TRY_CAST(trunc(total_pop) AS BIGINT), 9223372036854775807) AS total_pop,
    coalesce(TRY_CAST(trunc(households) AS BIGINT), 9223372036854775807) AS households,
    coalesce(TRY_CAST(trunc(commuters_16_over) AS BIGINT), 9223372036854775807)
        AS commuters_16_over,
    car_share, transit_share, walk_share, work_home_share, no_car_share, children_share,
    in_school_share, median_income, income_per_capita, bachelors_rate
FROM judged_census
WHERE reason IS NULL
