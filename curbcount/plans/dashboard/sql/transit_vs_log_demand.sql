-- uses: view_marks, view_trend_lines
SELECT
    tract AS geoid10, avg_transit_share, avg_log_trips_per_capita, avg_median_income,
    avg_total_pop, intercept + slope * avg_transit_share AS trend
FROM view_marks JOIN view_trend_lines ON fit = 'transit_log_capita'
WHERE grain = 'boundary'
