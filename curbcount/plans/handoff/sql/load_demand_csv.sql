-- uses: judged_lines
SELECT
    file_name,
    line_no,
    fields[1] AS tract_id,
    fields[2]::DECIMAL(2,0) AS month,
    fields[3]::DECIMAL(38,0) AS trip_count,
    fields[4]::DOUBLE AS trips_per_capita,
    fields[5]::DOUBLE AS trips_per_household,
    fields[6]::DOUBLE AS total_revenue,
    fields[7]::DOUBLE AS avg_trip_miles,
    fields[8]::DOUBLE AS avg_trip_minutes,
    fields[9]::DOUBLE AS avg_trip_total,
    fields[10]::DOUBLE AS avg_tip_rate,
    fields[11]::DECIMAL(38,0) AS total_pop,
    fields[12]::DECIMAL(38,0) AS households,
    fields[13]::DECIMAL(38,0) AS commuters_16_over,
    fields[14]::DOUBLE AS car_share,
    fields[15]::DOUBLE AS transit_share,
    fields[16]::DOUBLE AS walk_share,
    fields[17]::DOUBLE AS work_home_share,
    fields[18]::DOUBLE AS no_car_share,
    fields[19]::DOUBLE AS children_share,
    fields[20]::DOUBLE AS in_school_share,
    fields[21]::DOUBLE AS median_income,
    fields[22]::DOUBLE AS income_per_capita,
    fields[23]::DOUBLE AS bachelors_rate
FROM judged_lines
WHERE file_name NOT IN (SELECT file_name FROM judged_lines WHERE fault IS NOT NULL)
