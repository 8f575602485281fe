WITH trips AS (
  SELECT 'yellow' AS fleet, PULocationID, DOLocationID, tpep_pickup_datetime AS pickup
  FROM (SELECT DISTINCT * FROM yellow_trip_file)
  UNION ALL
  SELECT 'green', PULocationID, DOLocationID, lpep_pickup_datetime FROM (SELECT DISTINCT * FROM green_trip_file)
),
marked AS (
  SELECT *, coalesce(pickup - lag(pickup) OVER zones > INTERVAL 5 MINUTE, true)::INT AS starts
  FROM trips WHERE pickup IS NOT NULL
  WINDOW zones AS (PARTITION BY fleet, PULocationID, DOLocationID ORDER BY pickup)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY fleet, PULocationID, DOLocationID ORDER BY pickup
                              ROWS UNBOUNDED PRECEDING) AS run
  FROM marked
),
runs AS (SELECT fleet, PULocationID, DOLocationID, run, count(*) AS n FROM numbered GROUP BY ALL)
SELECT fleet, PULocationID, DOLocationID, sum(n)::BIGINT AS trips, sum(n // 2)::BIGINT AS saved
FROM runs GROUP BY ALL
