WITH
-- include _rides
,
-- include _green_window
, trips AS (
  SELECT date_trunc('hour', make_timestamp(tpep_pickup_datetime * 1000)) AS window_start, PULocationID,
         1 AS yellow, NULL AS green, CAST(total_amount AS DECIMAL(18,2)) AS y, NULL::DECIMAL(18,2) AS g
  FROM ride_good
  UNION ALL
  SELECT date_trunc('hour', event_ts), PULocationID, NULL, 1, NULL, CAST(total_amount AS DECIMAL(18,2))
  FROM green_good
)
SELECT window_start, PULocationID, count(yellow) AS yellow_trips, count(green) AS green_trips,
       CAST(sum(y) AS DOUBLE) AS yellow_revenue, CAST(sum(g) AS DOUBLE) AS green_revenue
FROM trips GROUP BY ALL
