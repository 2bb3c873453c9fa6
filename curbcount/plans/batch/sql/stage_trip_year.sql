SELECT * FROM taxi_trips WHERE year(trip_start_timestamp) = 2017
