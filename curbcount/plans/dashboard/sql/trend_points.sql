-- The points of the six trend lines, for each month and, as month 0, for the year.
-- uses: view_rows
WITH grains AS (
    SELECT unnest([month, 0]) AS period, 'tract' AS grain, tract_id AS tract, * FROM view_rows
    UNION ALL SELECT unnest([month, 0]), 'boundary', geoid10, * FROM view_rows
), marks AS (
    SELECT
        period AS month, grain,
        if(min(median_income) = max(median_income), min(median_income), avg(median_income))
            AS income,
        if(min(no_car_share) = max(no_car_share), min(no_car_share), avg(no_car_share)) AS no_car,
        if(min(transit_share) = max(transit_share), min(transit_share), avg(transit_share))
            AS transit,
        if(min(walk_share) = max(walk_share), min(walk_share), avg(walk_share)) AS walk,
        avg(log_capita) AS log_capita,
        avg(log_household) AS log_household,
        avg(trips_per_capita) AS capita,
        avg(trips_per_household) AS household
    FROM grains
    GROUP BY period, grain, tract
    HAVING income BETWEEN 10980 AND 160833
        AND no_car BETWEEN 0.01320361362056984e0 AND 0.74773413897280971e0
        AND transit BETWEEN 0.045104086353122595e0 AND 0.7142857142857143e0
)
SELECT *
FROM (
    SELECT 'income_log_capita' AS fit, month, income AS x, log_capita AS y
    FROM marks WHERE grain = 'tract'
    UNION ALL
    SELECT 'no_car_log_household', month, no_car, log_household FROM marks WHERE grain = 'boundary'
    UNION ALL
    SELECT 'transit_log_capita', month, transit, log_capita FROM marks WHERE grain = 'boundary'
    UNION ALL
    SELECT 'income_log_household', month, income, log_household FROM marks WHERE grain = 'tract'
    UNION ALL
    SELECT 'income_household', month, income, household FROM marks WHERE grain = 'tract'
    UNION ALL
    SELECT 'walk_capita', month, walk, capita FROM marks WHERE grain = 'tract'
)
WHERE x IS NOT NULL AND y IS NOT NULL
