-- uses: clean_trips
WITH quartiles AS (
    SELECT
        tract_id,
        quantile_cont(trip_seconds, 0.25) AS q1,
        quantile_cont(trip_seconds, 0.5) AS median,
        quantile_cont(trip_seconds, 0.75) AS q3
    FROM clean_trips
    GROUP BY tract_id
), fenced AS (
    SELECT *, trip_seconds BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM clean_trips JOIN quartiles USING (tract_id)
)
SELECT
    tract_id,
    count(*) AS trips,
    avg(trip_seconds) AS mean_seconds,
    q1, median, q3,
    min(trip_seconds) FILTER (inside) AS whisker_low,
    max(trip_seconds) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY ALL
