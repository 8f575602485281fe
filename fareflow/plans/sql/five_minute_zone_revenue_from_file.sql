SELECT time_bucket(INTERVAL 5 MINUTE, date_trunc('second', lpep_pickup_datetime),
                   TIMESTAMP '1970-01-01 00:00:00') AS window_start,
       coalesce(PULocationID, 0) AS PULocationID, count(*) AS num_trips,
       CAST(sum(CAST(coalesce(total_amount, 0) AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM green_trip_file
WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
GROUP BY ALL
