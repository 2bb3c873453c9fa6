-- The six trend lines for each month and, as month 0, for the year.
-- uses: trend_points
WITH wanted AS (
    SELECT fit, unnest(range(13))::INTEGER AS month
    FROM unnest(['income_log_capita', 'no_car_log_household', 'transit_log_capita',
        'income_log_household', 'income_household', 'walk_capita']) AS fits(fit)
)
SELECT
    fit, month,
    count(x) AS points,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) THEN if(min(y) = max(y), 1, corr(x, y) ** 2) END AS r_squared
FROM wanted LEFT JOIN trend_points USING (fit, month)
GROUP BY fit, month
