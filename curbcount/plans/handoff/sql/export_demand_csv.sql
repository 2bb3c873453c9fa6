-- uses: tract_month_demand
SELECT
    1 + row_number() OVER (ORDER BY tract_id, month) AS line_no,
    23 AS field_count,
    tract_id, month, trip_count, total_revenue, avg_trip_miles, avg_trip_minutes, avg_trip_total,
    avg_tip_rate
FROM tract_month_demand
