-- uses: refresh_dashboard
SELECT
    state_id,
    if(sheet = 'income', 'income_log_capita', 'walk_capita') AS fit,
    count(x) AS points,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) THEN if(min(y) = max(y), 1, corr(x, y) ** 2) END AS r_squared
FROM (SELECT state_id, unnest(['income', 'walk']) AS sheet FROM dashboard_states)
LEFT JOIN (SELECT * FROM refresh_dashboard WHERE y IS NOT NULL) USING (state_id, sheet)
GROUP BY state_id, sheet
