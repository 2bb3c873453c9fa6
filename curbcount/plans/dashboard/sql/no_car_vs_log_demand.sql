-- uses: view_marks, view_trend_lines
SELECT
    tract AS geoid10, avg_no_car_share, avg_log_trips_per_household, avg_median_income,
    intercept + slope * avg_no_car_share AS trend
FROM view_marks JOIN view_trend_lines ON fit = 'no_car_log_household'
WHERE grain = 'boundary'
