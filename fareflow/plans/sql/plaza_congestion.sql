WITH
-- include _tolls
, passages AS (
  SELECT "timestamp", vehicle_id, vehicle_type, toll_plaza_id FROM toll_dec WHERE reason IS NULL
),
hourly AS (
  SELECT toll_plaza_id, date_trunc('hour', "timestamp") AS hour_start, count(*) AS passages
  FROM passages GROUP BY ALL
),
usual AS (
  SELECT *, median(passages) OVER (PARTITION BY toll_plaza_id, hour(hour_start)) AS usual FROM hourly
)
SELECT toll_plaza_id, hour_start, passages, usual, passages / usual AS load FROM usual
