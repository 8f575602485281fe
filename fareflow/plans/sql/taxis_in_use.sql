WITH trips AS (
  SELECT 'yellow' AS fleet, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM yellow_trip_file
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trip_file
), good AS (SELECT * FROM trips WHERE b > a),
hours AS (SELECT fleet, date_trunc('hour', a) AS hour_start, count(*) AS started FROM good GROUP BY ALL),
moments AS (
  SELECT fleet, hour_start, hour_start AS t FROM hours
  UNION SELECT fleet, date_trunc('hour', a), a FROM good
), changes AS (
  SELECT fleet, t, sum(d) AS d FROM (
    SELECT fleet, a AS t, 1 AS d FROM good UNION ALL SELECT fleet, b, -1 FROM good) GROUP BY ALL
), levels AS (SELECT fleet, t, sum(d) OVER (PARTITION BY fleet ORDER BY t) AS n FROM changes),
seen AS (SELECT m.fleet, m.hour_start, coalesce(l.n, 0) AS n
         FROM moments m ASOF LEFT JOIN levels l ON m.fleet = l.fleet AND m.t >= l.t)
SELECT fleet, hour_start, started, CAST(max(n) AS BIGINT) AS peak
FROM hours JOIN seen USING (fleet, hour_start) GROUP BY ALL
