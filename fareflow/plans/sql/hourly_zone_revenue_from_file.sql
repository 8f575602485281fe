SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, coalesce(PULocationID, 0) AS PULocationID,
       count(*) AS num_trips,
       CAST(sum(CAST(coalesce(total_amount, 0) AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM yellow_trip_file
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
