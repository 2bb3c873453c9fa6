-- uses: refresh_dashboard
WITH quartered AS (
    SELECT *, quantile_cont(y, [0.25, 0.5, 0.75]) OVER (PARTITION BY state_id, bin_index) AS q
    FROM refresh_dashboard
    WHERE sheet = 'no_car_box' AND y IS NOT NULL
), fenced AS (
    SELECT *, y BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM quartered
)
SELECT
    state_id, bin_index,
    bin_index * 0.128::DOUBLE AS bin_lower,
    count(*) AS points,
    avg(y) AS mean_value,
    q[1] AS q1, q[2] AS median, q[3] AS q3,
    min(y) FILTER (inside) AS whisker_low,
    max(y) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY state_id, bin_index, q
