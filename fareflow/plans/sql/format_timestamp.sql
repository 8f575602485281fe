SELECT 'yellow' AS source, strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_text,
       strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_text
FROM yellow_trip_file
UNION ALL
SELECT 'green', strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'),
       strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S')
FROM green_trip_file
