SELECT tpep_pickup_datetime AS pickup,
       CAST(floor(epoch_us(tpep_pickup_datetime) / 1000) AS BIGINT) AS pickup_ms
FROM yellow_trip_file
