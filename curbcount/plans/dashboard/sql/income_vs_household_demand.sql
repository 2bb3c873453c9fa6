-- uses: view_marks, view_trend_lines
SELECT
    tract AS tract_id, avg_median_income, avg_log_trips_per_household, avg_trips_per_household,
    avg_total_pop,
    logged.intercept + logged.slope * avg_median_income AS trend_log,
    plain.intercept + plain.slope * avg_median_income AS trend_plain
FROM view_marks
JOIN view_trend_lines AS logged ON logged.fit = 'income_log_household'
JOIN view_trend_lines AS plain ON plain.fit = 'income_household'
WHERE grain = 'tract'
