WITH
-- include _green_strict
SELECT t_pick AS lpep_pickup_datetime, t_drop AS lpep_dropoff_datetime,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
       CAST(passenger_count AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DECIMAL(18,2)) AS trip_distance,
       CAST(tip_amount AS DECIMAL(18,2)) AS tip_amount,
       CAST(total_amount AS DECIMAL(18,2)) AS total_amount
FROM gs_dec
WHERE reason IS NULL
