WITH y AS (
  SELECT 'yellow' AS source, count(*) AS "rows",
    count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickup,
    count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS null_dropoff,
    count(*) FILTER (WHERE passenger_count IS NULL) AS null_passenger_count,
    count(*) FILTER (WHERE total_amount < 0) AS negative_total,
    count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS dropoff_before_pickup,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM yellow_trip_file)) AS repeated_rows
  FROM yellow_trip_file
),
g AS (
  SELECT 'green' AS source, count(*) AS "rows",
    count(*) FILTER (WHERE lpep_pickup_datetime IS NULL) AS null_pickup,
    count(*) FILTER (WHERE lpep_dropoff_datetime IS NULL) AS null_dropoff,
    count(*) FILTER (WHERE passenger_count IS NULL) AS null_passenger_count,
    count(*) FILTER (WHERE total_amount < 0) AS negative_total,
    count(*) FILTER (WHERE lpep_dropoff_datetime < lpep_pickup_datetime) AS dropoff_before_pickup,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM green_trip_file)) AS repeated_rows
  FROM green_trip_file
)
SELECT * FROM y UNION ALL SELECT * FROM g
