SELECT json_object('PULocationID', coalesce(PULocationID, 0), 'DOLocationID', coalesce(DOLocationID, 0),
                   'trip_distance', coalesce(trip_distance, 0.0), 'total_amount', coalesce(total_amount, 0.0),
                   'tpep_pickup_datetime', CAST(floor(epoch_us(tpep_pickup_datetime) / 1000) AS BIGINT))::VARCHAR AS value
FROM yellow_trip_file
WHERE tpep_pickup_datetime IS NOT NULL
