WITH
-- include _rides
,
-- include _green_window
, delays AS (
  SELECT topic, arrival, epoch_ms(arrival) - tpep_pickup_datetime AS delay FROM ride_good
  UNION ALL
  SELECT topic, arrival, epoch_ms(arrival) - epoch_ms(event_ts) AS delay FROM green_good
)
SELECT topic, date_trunc('hour', timezone('UTC', arrival)) AS arrival_hour, count(*) AS messages,
       count(*) FILTER (WHERE delay > 5000) AS late, max(delay) AS max_delay_ms
FROM delays GROUP BY ALL
