-- uses: income_vs_log_demand, no_car_vs_log_demand, transit_vs_log_demand
-- uses: income_vs_household_demand, walk_vs_demand, demand_by_car_share, no_car_box_points
-- uses: demand_map, no_car_map, view_trend_lines, demand_box_by_no_car
SELECT 'income' AS table_name, count(*) AS row_count, 6 AS column_count FROM income_vs_log_demand
UNION ALL SELECT 'no_car', count(*), 5 FROM no_car_vs_log_demand
UNION ALL SELECT 'transit', count(*), 6 FROM transit_vs_log_demand
UNION ALL SELECT 'household', count(*), 7 FROM income_vs_household_demand
UNION ALL SELECT 'walk', count(*), 6 FROM walk_vs_demand
UNION ALL SELECT 'car_share', count(*), 5 FROM demand_by_car_share
UNION ALL SELECT 'no_car_box', count(*), 4 FROM no_car_box_points
UNION ALL SELECT 'map', count(*), 11 FROM demand_map
UNION ALL SELECT 'no_car_map', count(*), 5 FROM no_car_map
UNION ALL SELECT 'trend_lines', count(*), 5 FROM view_trend_lines
UNION ALL SELECT 'boxes', count(*), 10 FROM demand_box_by_no_car
