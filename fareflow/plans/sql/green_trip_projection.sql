SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, passenger_count,
       trip_distance, tip_amount, total_amount
FROM green_trip_file
