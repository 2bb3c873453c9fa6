-- uses: state_marks
SELECT
    state_id, sheet, tract, bin_index,
    CASE sheet WHEN 'income' THEN avg_median_income WHEN 'walk' THEN avg_walk_share END AS x,
    CASE sheet
        WHEN 'income' THEN avg_log_trips_per_capita
        WHEN 'no_car_box' THEN avg_trips_per_household
        WHEN 'map' THEN avg_log_trips_per_household
        ELSE avg_trips_per_capita
    END AS y
FROM state_marks
WHERE sheet <> 'unselected'
