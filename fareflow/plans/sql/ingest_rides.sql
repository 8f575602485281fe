WITH
-- include _rides
SELECT PULocationID, DOLocationID, trip_distance, total_amount,
       make_timestamp(tpep_pickup_datetime * 1000) AS pickup_datetime
FROM ride_good
