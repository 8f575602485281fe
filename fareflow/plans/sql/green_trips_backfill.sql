SELECT date_trunc('second', lpep_pickup_datetime) AS lpep_pickup_datetime,
       date_trunc('second', lpep_dropoff_datetime) AS lpep_dropoff_datetime,
       coalesce(PULocationID, 0) AS pickup_location_id, coalesce(DOLocationID, 0) AS dropoff_location_id,
       CAST(coalesce(passenger_count, 0) AS INTEGER) AS passenger_count,
       CAST(coalesce(trip_distance, 0) AS DECIMAL(18,2)) AS trip_distance,
       CAST(coalesce(tip_amount, 0) AS DECIMAL(18,2)) AS tip_amount,
       CAST(coalesce(total_amount, 0) AS DECIMAL(18,2)) AS total_amount
FROM green_trip_file
WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
  AND coalesce(passenger_count, 0) = floor(coalesce(passenger_count, 0))
