WITH
-- include _rides
SELECT "partition", "offset", tpep_pickup_datetime AS pickup_ms,
       make_timestamptz(tpep_pickup_datetime * 1000) AS pickup
FROM ride_good
