-- uses: view_marks, view_trend_lines
SELECT
    tract AS tract_id, avg_walk_share, avg_trips_per_capita, avg_median_income, sum_total_pop,
    intercept + slope * avg_walk_share AS trend
FROM view_marks JOIN view_trend_lines ON fit = 'walk_capita'
WHERE grain = 'tract'
