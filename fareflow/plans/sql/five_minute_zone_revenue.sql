WITH
-- include _green_window
SELECT time_bucket(INTERVAL 5 MINUTE, event_ts, TIMESTAMP '1970-01-01 00:00:00') AS window_start,
       PULocationID,
       count(*) AS num_trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM green_good
GROUP BY ALL
