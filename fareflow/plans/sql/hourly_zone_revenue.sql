WITH
-- include _rides
SELECT date_trunc('hour', make_timestamp(tpep_pickup_datetime * 1000)) AS window_start,
       PULocationID,
       count(*) AS num_trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM ride_good
GROUP BY ALL
