-- uses: annual_tract_demand
WITH pairs AS (
    UNPIVOT (SELECT * FROM annual_tract_demand WHERE trips_per_capita IS NOT NULL)
    ON COLUMNS('_share$|_rate$|income') INTO NAME trait VALUE x
), ranked AS (
    SELECT
        trait, x, trips_per_capita AS y,
        rank() OVER (PARTITION BY trait ORDER BY x)
            + (count(*) OVER (PARTITION BY trait, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY trait ORDER BY y)
            + (count(*) OVER (PARTITION BY trait, y) - 1) / 2 AS y_rank
    FROM pairs
)
SELECT
    trait,
    count(x) AS tracts,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, log10(y + 0.01)) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
FROM unnest(['car_share', 'transit_share', 'walk_share', 'work_home_share', 'no_car_share',
    'children_share', 'in_school_share', 'bachelors_rate', 'median_income', 'income_per_capita'])
    AS traits(trait)
LEFT JOIN ranked USING (trait)
GROUP BY trait
