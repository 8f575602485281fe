SELECT json_object('PULocationID', PULocationID, 'DOLocationID', DOLocationID,
                   'trip_distance', trip_distance, 'total_amount', total_amount,
                   'tpep_pickup_datetime', CAST(floor(epoch_us(tpep_pickup_datetime) / 1000) AS BIGINT))::VARCHAR AS value
FROM yellow_trip_file
