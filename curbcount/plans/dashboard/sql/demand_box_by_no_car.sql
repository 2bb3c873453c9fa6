-- uses: no_car_box_points
SELECT
    bin_index,
    bin_index * 0.128::DOUBLE AS bin_lower,
    count(*) AS points,
    avg(value) AS mean_value,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3,
    min(value) FILTER (NOT is_outlier) AS whisker_low,
    max(value) FILTER (NOT is_outlier) AS whisker_high,
    count(*) FILTER (is_outlier) AS outliers
FROM (SELECT *, avg_trips_per_household AS value FROM no_car_box_points)
WHERE value IS NOT NULL
GROUP BY bin_index
