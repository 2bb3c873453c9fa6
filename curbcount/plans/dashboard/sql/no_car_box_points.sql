-- uses: view_marks
SELECT
    bin_index, tract AS geoid10, avg_trips_per_household,
    (avg_trips_per_household NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) IS TRUE
        AS is_outlier
FROM (
    SELECT
        *,
        quantile_cont(avg_trips_per_household, 0.25) OVER (PARTITION BY bin_index) AS q1,
        quantile_cont(avg_trips_per_household, 0.75) OVER (PARTITION BY bin_index) AS q3
    FROM view_marks
    WHERE grain = 'box'
)
