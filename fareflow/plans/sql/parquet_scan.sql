SELECT PULocationID, DOLocationID, trip_distance, total_amount, tpep_pickup_datetime
FROM yellow_trip_file
