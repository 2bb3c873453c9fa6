-- uses: state_marks
SELECT
    state_id, tract AS tract_id, demand_rows, trips, avg_trips_per_capita, avg_trips_per_household,
    avg_median_income, avg_no_car_share, avg_transit_share
FROM state_marks
WHERE sheet = 'unselected'
