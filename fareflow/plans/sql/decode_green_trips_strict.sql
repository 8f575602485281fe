WITH
-- include _green_strict
SELECT "partition", "offset", strict_reason IS NULL AS ok,
  CASE WHEN strict_reason IS NULL THEN s_pick END AS lpep_pickup_datetime,
  CASE WHEN strict_reason IS NULL THEN s_drop END AS lpep_dropoff_datetime,
  CASE WHEN strict_reason IS NULL THEN PULocationID END AS PULocationID,
  CASE WHEN strict_reason IS NULL THEN DOLocationID END AS DOLocationID,
  CASE WHEN strict_reason IS NULL THEN passenger_count END AS passenger_count,
  CASE WHEN strict_reason IS NULL THEN trip_distance END AS trip_distance,
  CASE WHEN strict_reason IS NULL THEN tip_amount END AS tip_amount,
  CASE WHEN strict_reason IS NULL THEN total_amount END AS total_amount
FROM gs_dec
