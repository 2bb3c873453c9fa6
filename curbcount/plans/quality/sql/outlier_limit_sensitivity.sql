-- uses: judged_trips
SELECT
    limit_percent, month,
    count(*) AS trip_count,
    count(DISTINCT tract_id) AS tract_count,
    sum(trip_total) AS total_revenue,
    avg(trip_miles) AS avg_trip_miles,
    avg(trip_seconds) / 60 AS avg_trip_minutes
FROM (SELECT *, unnest([25, 50, 100, 200]) AS limit_percent FROM judged_trips)
WHERE ok_tracts AND ok_year AND ok_positive AND ok_money AND ok_tract_code
    AND trip_seconds < 14400 * limit_percent / 100
    AND trip_miles < 100 * limit_percent / 100
    AND trip_total < 500 * limit_percent / 100
    AND speed_mph > 1 AND speed_mph < 80 * limit_percent / 100
GROUP BY ALL
