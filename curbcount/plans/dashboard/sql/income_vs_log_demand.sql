-- uses: view_marks, view_trend_lines
SELECT
    tract AS tract_id, avg_median_income, avg_log_trips_per_capita, avg_bachelors_rate,
    sum_total_pop, intercept + slope * avg_median_income AS trend
FROM view_marks JOIN view_trend_lines ON fit = 'income_log_capita'
WHERE grain = 'tract'
