WITH trips AS (
  SELECT 'yellow' AS fleet, PULocationID, DOLocationID, total_amount,
         epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS us FROM yellow_trip_file
  UNION ALL
  SELECT 'green', PULocationID, DOLocationID, total_amount,
         epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime) FROM green_trip_file
)
SELECT PULocationID, DOLocationID, count(*) FILTER (fleet = 'yellow') AS yellow_trips,
       count(*) FILTER (fleet = 'green') AS green_trips,
       median(us / 1e6) FILTER (us >= 0) AS median_seconds,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM trips GROUP BY ALL
