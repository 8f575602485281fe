SELECT coalesce(PULocationID, 0) AS PULocationID, coalesce(DOLocationID, 0) AS DOLocationID,
       coalesce(trip_distance, 0.0) AS trip_distance, coalesce(total_amount, 0.0) AS total_amount,
       tpep_pickup_datetime
FROM yellow_trip_file
