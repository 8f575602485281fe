WITH
-- include _rides
SELECT "partition", "offset", PULocationID, DOLocationID, trip_distance, total_amount,
       tpep_pickup_datetime, make_timestamptz(tpep_pickup_datetime * 1000) AS event_timestamp
FROM ride_dec
WHERE reason IS NULL OR reason = 'missing_time'
