-- Per state, the marks of each sheet and, as 'unselected', the tracts without regard to selections.
-- uses: state_rows, drawable_tracts
WITH sheets AS (
    SELECT
        unnest(['income', 'walk', 'unselected']) AS sheet, tract_id AS tract,
        NULL::INTEGER AS bin_index, *
    FROM state_rows
    UNION ALL SELECT 'car_share', NULL, car_bin, * FROM state_rows
    UNION ALL SELECT 'no_car_box', geoid10, no_car_bin, * FROM state_rows
    UNION ALL
    SELECT 'map', geoid10, NULL, * FROM state_rows SEMI JOIN drawable_tracts USING (geoid10)
)
SELECT
    state_id, sheet, tract, bin_index,
    count(*) AS demand_rows,
    sum(trip_count)::BIGINT AS trips,
    avg(trips_per_capita) AS avg_trips_per_capita,
    avg(trips_per_household) AS avg_trips_per_household,
    avg(log_capita) AS avg_log_trips_per_capita,
    avg(log_household) AS avg_log_trips_per_household,
    if(min(median_income) = max(median_income), min(median_income), avg(median_income))
        AS avg_median_income,
    if(min(no_car_share) = max(no_car_share), min(no_car_share), avg(no_car_share))
        AS avg_no_car_share,
    if(min(transit_share) = max(transit_share), min(transit_share), avg(transit_share))
        AS avg_transit_share,
    if(min(walk_share) = max(walk_share), min(walk_share), avg(walk_share)) AS avg_walk_share
FROM sheets
WHERE month BETWEEN month_min AND month_max
    AND (sheet = 'unselected' OR list_has_all([sheet], failed_sheets))
GROUP BY state_id, sheet, tract, bin_index, income_min, income_max, no_car_min, no_car_max
HAVING avg_median_income BETWEEN income_min AND income_max
    AND avg_no_car_share BETWEEN no_car_min AND no_car_max
    AND avg_transit_share BETWEEN 0.045104086353122595e0 AND 0.7142857142857143e0
