SELECT json_object('lpep_pickup_datetime', strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'),
                   'lpep_dropoff_datetime', strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'),
                   'PULocationID', coalesce(PULocationID, 0), 'DOLocationID', coalesce(DOLocationID, 0),
                   'passenger_count', coalesce(passenger_count, 0.0),
                   'trip_distance', coalesce(trip_distance, 0.0),
                   'tip_amount', coalesce(tip_amount, 0.0), 'total_amount', coalesce(total_amount, 0.0))::VARCHAR AS value
FROM green_trip_file
WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
