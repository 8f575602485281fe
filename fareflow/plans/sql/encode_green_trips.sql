SELECT json_object('lpep_pickup_datetime', strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'),
                   'lpep_dropoff_datetime', strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'),
                   'PULocationID', PULocationID, 'DOLocationID', DOLocationID,
                   'passenger_count', passenger_count, 'trip_distance', trip_distance,
                   'tip_amount', tip_amount, 'total_amount', total_amount)::VARCHAR AS value
FROM green_trip_file
