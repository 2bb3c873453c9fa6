-- uses: view_marks
SELECT
    bin_index, bin_index * 0.05::DOUBLE AS bin_lower, demand_rows, avg_trips_per_capita,
    tract_id_sum
FROM view_marks
WHERE grain = 'car_bin'
